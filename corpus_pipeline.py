"""From raw documents to token files for training, in five stages.

Each stage takes the documents that the one before it kept and returns those that it keeps,
in the same columns; the last one returns the index of the token files. ``run`` applies them
all. Rows without a ``doc_id`` pass the other filters, but copies among them don't
pass the near-duplicate stage; the mix leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.llm.decontamination import benchmark_overlap
from tariffscope.llm.mixing import mixed_documents
from tariffscope.llm.near_duplicates import near_duplicates
from tariffscope.llm.queries import documents, tokenizer_path, word_count
from tariffscope.llm.storage import stored
from tariffscope.llm.token_records import read_token_records, write_token_records
from tariffscope.llm.toxicity import score_toxicity
from tariffscope.session import scratch_path

#: Where most nearest examples are toxic, a document goes.
MOST_TOXIC = 0.5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are mostly toxic."""
    scores = score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, scores.where(F.col("score") >= MOST_TOXIC))


def one_per_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id`` and add its ``key``: the id or, without one, a hash of the text beyond all ids."""
    keyed = docs.withColumn("key", F.coalesce("doc_id", F.xxhash64("text").bitwiseAND((1 << 62) - 1) + (1 << 62)))
    repeated = stored(keyed.groupBy("key").count().where("count > 1").select("key"), "repeated")
    first = stored(keyed.join(repeated, "key", "left_semi").dropDuplicates(["key"]), "first-rows")
    return keyed.join(repeated, "key", "left_anti").unionByName(first)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row per id."""
    single = one_per_id(docs)
    copies = near_duplicates(single, id_col="key").where("key <> component_id").select("key")
    return single.join(stored(copies, "rejected"), "key", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat ten or more words in a row of a benchmark item, exactly or nearly."""
    found = benchmark_overlap(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(docs, found.where((F.size("hits") > 0) | (F.size("near_hits") > 0)))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source in proportion to its weight; a document may come up to three times."""
    return mixed_documents(docs, word_count(F.col("text"))).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and read them back: a row per document with its place, length and checksum."""
    folder = scratch_path(spark, "training-tokens")
    return read_token_records(write_token_records(docs, tokenizer_path(), folder), folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is stored first."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
