"""The corpus operators applied to the standard tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.llm.decontamination import benchmark_overlap
from tariffscope.llm.embedding_links import similar_embeddings
from tariffscope.llm.language_model import score_texts
from tariffscope.llm.mixing import plan_mix, words_taken
from tariffscope.llm.near_duplicates import near_duplicates
from tariffscope.llm.secret_scan import scan_secrets, spans
from tariffscope.llm.sequence_packing import pack_documents
from tariffscope.llm.sharding import ring_shards
from tariffscope.llm.token_alignment import align_tokens
from tariffscope.llm.token_counts import count_tokens
from tariffscope.llm.token_records import read_token_records, write_token_records
from tariffscope.llm.toxicity import score_toxicity
from tariffscope.session import scratch_path

CONTEXT_TOKENS = 1024
TOXIC_SCORE = 0.3
TOKENIZER = "byte_bpe_50k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds the context window.

    Starts from an empty cache; a standing job passes ``count_tokens`` the path of its own.
    """
    counts = count_tokens(documents(spark, data_dir), tokenizer_path(), scratch_path(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and read every record back."""
    folder = scratch_path(spark, "token-records")
    index = write_token_records(documents(spark, data_dir), tokenizer_path(), folder)
    return read_token_records(index, folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread the documents over 40 shards of almost equal bytes."""
    return ring_shards(documents(spark, data_dir), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as counts per kind and as spans; starts from an empty ledger."""
    found = scan_secrets(documents(spark, data_dir), scratch_path(spark, "secret-ledger"))

    def count(rule: int):
        return F.size(F.filter("findings", lambda f: f["rule"] == rule)).cast("long")

    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(spans(F.col("findings")), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten or more words in a row of a benchmark item, and how many items it nearly repeats."""
    found = benchmark_overlap(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    places = F.flatten(F.transform("hits", lambda h: F.sequence(h["first"], h["last"])))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"].cast("string"))))
    n_hit = F.size(F.array_distinct(places)).cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                        F.size(F.array_distinct(F.transform("near_hits", lambda h: h["item"]))).cast("long").alias("n_near_items"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3, ... takes."""
    plan, draws = plan_mix(documents(spark, data_dir), word_count(F.col("text")))
    return words_taken(plan, draws).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles; the smallest id of each is kept."""
    found = near_duplicates(documents(spark, data_dir), width=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def in_fold(doc_id: Column, folds: int) -> Column:
    """Whether a document is held out: the checksum of its id leaves the remainder 2."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~in_fold(F.col("doc_id"), 4))
    scored = score_toxicity(documents(spark, data_dir), labels)
    return scored.select("doc_id", in_fold(F.col("doc_id"), 4).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "evidence")


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document by a model of the six sevenths that aren't held out."""
    scored = score_texts(documents(spark, data_dir), training="pmod(crc32(cast(doc_id as string)), 7) <> 2")
    return scored.select("doc_id", in_fold(F.col("doc_id"), 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.9 or more; the smallest id of each group is kept."""
    found = similar_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model lie over each other in every document."""
    return align_tokens(documents(spark, data_dir), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"))
