"""Exact global positions without a single-partition window.

A window ordered over a whole table (or over a binary label) runs in one or two
tasks. Instead, rows are spread over many buckets whose order is part of the
sort order; each bucket is counted, the small table of bucket counts is
prefix-summed, and each row's position is its bucket offset plus its row number
inside the bucket. Work is spread over ``buckets`` tasks and the offsets table
has one row per (stratum, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.session import checkpoint_shared

# 65,536 buckets keep each bucket's sort small even for tens of billions of rows,
# while the bucket-count table stays small enough to broadcast.
DEFAULT_BUCKETS = 1 << 16


def seeded_hash(seed: int, cols: list[str]) -> Column:
    """A 64-bit hash of ``seed`` and the row's values; identical values hash alike,
    whatever the partitioning."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def positions(df: DataFrame, strata: list[str], order: list[Column], bucket: Column,
              name: str = "position", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add a zero-based ``name`` position within each stratum, ordered by
    (``bucket``, *``order``*), plus ``<name>_size`` = the stratum's row count.

    ``bucket`` must be an integer in [0, buckets) that agrees with the order
    (rows in a lower bucket come first); ``order`` must break all ties.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*strata).orderBy("_bucket")
    offsets = counts.select(
        *strata, "_bucket",
        (F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*strata)).alias(f"{name}_size"))
    offsets = offsets.fillna({"_offset": 0})
    inner = Window.partitionBy(*strata, "_bucket").orderBy(*order)
    joined = tagged.join(offsets, [*strata, "_bucket"]) if strata else tagged.join(offsets, "_bucket")
    return (joined.withColumn(name, F.col("_offset") + F.row_number().over(inner) - 1)
            .drop("_bucket", "_offset"))


def running_sums(df: DataFrame, order: list[Column], measures: dict[str, str]) -> DataFrame:
    """Add, for each ``measures`` entry (new column: summed column), the sum over all rows
    that come before this one in ``order``, and ``<new column>_total`` over the whole table.

    ``order`` must break all ties. Rows are dealt to ranges of about equally many rows; the
    ranges come from a sample, so they are stored once, in the shared checkpoint folder. Range
    totals are prefix-summed in a table of one row per range.
    """
    ranges = checkpoint_shared(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    totals = ranges.groupBy("_range").agg(*[F.sum(c).alias(f"_{name}") for name, c in measures.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in measures],
                            *[F.sum(f"_{name}").over(Window.partitionBy()).alias(f"{name}_total") for name in measures])
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.join(offsets, "_range")
            .withColumns({name: F.col(f"_{name}") + F.coalesce(F.sum(c).over(within), F.lit(0)) for name, c in measures.items()})
            .drop("_range", *[f"_{name}" for name in measures]))


def assign_row_ids(df: DataFrame, name: str = "user_id") -> DataFrame:
    """Number the rows of a freshly read file source 0, 1, 2, ... in file order.

    Rows keep their file order inside a read partition; the split (file and
    byte offset) orders the partitions' blocks. Block sizes are counted in one
    small aggregation, prefix-summed and broadcast, so rows stay in the task that
    read them and none sorts a whole split. Must be applied directly to a file read, before any shuffle.
    """
    tagged = df.select(
        "*", F.input_file_name().alias("_file"), F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_mono"))
    blocks = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", "_first",
                           F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(blocks), ["_file", "_block"])
    rid = (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("bigint")
    return numbered.select(rid.alias(name), *[F.col(f"`{c}`") for c in df.columns if c != name])
