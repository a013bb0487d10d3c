"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for every id of ``links(a, b)``; component is its smallest id.

    Each pass points every id at the smallest id among its neighbours, first for larger
    neighbours, then for smaller ones. The number of passes grows with the logarithm of the
    longest chain. All state is a link table in shared storage; minima are combined before
    the shuffle, so an id with very many neighbours doesn't gather in one task. Self-links
    and repeated links are allowed; an empty table gives an empty result.
    """
    step = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    step = stored(step.distinct(), "links")
    before = None
    while True:
        after = step.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after[0] == 0 or after == before:
            break
        before = after
        step = stored(_small_star(_large_star(step)), "links")
    roots = step.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return step.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()
