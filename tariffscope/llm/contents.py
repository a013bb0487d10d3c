"""Content addressing: work on one copy of each distinct text, then give the result to all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def unseen_texts(texts: DataFrame, rows: DataFrame, known: DataFrame) -> DataFrame:
    """One copy of each text of ``texts(id, text)`` whose digest isn't in ``known``.

    ``rows(id, digest)`` holds the digests of all texts. The copy with the smallest id is
    taken, so that no task gathers the copies of one text. Where ids repeat or are null, a
    text may come more than once; callers keep one result per digest.
    """
    missing = rows.join(known, "digest", "left_anti").groupBy("digest").agg(F.min("id").alias("id"))
    chosen = texts.join(missing.select("id").where("id is not null").distinct(), "id", "left_semi")
    return chosen.unionByName(texts.where("id is null")).select(content_digest(F.col("text")).alias("digest"), "text")
