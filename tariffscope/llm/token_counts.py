"""Token counts from a digest cache: a text is encoded once per tokenizer version, ever."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.contents import content_digest, unseen_texts
from tariffscope.llm.storage import stored

CACHE_SCHEMA = "digest string, tokenizer_digest string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """SHA-256 of the tokenizer file: any change of vocabulary or settings is a new version."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(id, n_bytes, n_tokens)``, one row per row of ``docs``.

    Texts are looked up in the Parquet table at ``cache_path`` by the SHA-256 of their
    content and of the tokenizer file. One copy of each text that is missing there is
    encoded, and its count is appended to the cache. No special tokens are added. A null
    text counts as an empty one; repeated rows each get their row. ``tokenizer_path`` must
    exist on every machine.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer_path)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = stored(texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"),
                               content_digest(F.col("text")).alias("digest")), "digests")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)  # so that it exists
    missing = unseen_texts(texts, rows, _counts(spark, cache_path, version))
    (missing.mapInArrow(_counter(tokenizer_path), "digest string, n_tokens long")
     .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
     .select("digest", F.lit(version).alias("tokenizer_digest"), "n_tokens")
     .write.mode("append").parquet(cache_path))
    return (rows.join(_counts(spark, cache_path, version), "digest", "left")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens"))


def _counts(spark, cache_path: str, version: str) -> DataFrame:
    """One count per text, also where two jobs have added the same text."""
    return (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer_digest") == version)
            .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))


def _counter(path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tariffscope.llm.encoding import encoder_for

        encoder = encoder_for(path)
        for batch in batches:
            n = [np.diff(cuts) for _, cuts in encoder.encode(batch.column("text"))]
            counts = np.concatenate(n) if n else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())],
                                             ["digest", "n_tokens"])
    return count
