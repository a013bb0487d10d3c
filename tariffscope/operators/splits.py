"""Repeatable, exact train/validation/test splits, folds, scaling and weights.

A row's place depends only on a seed and its values: rows are ordered within
their class by a seeded hash of the values (ties broken by the values), and the
class is cut at exact counts. Positions come from ``ordering.positions``, so no
single task sorts a whole class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.billing import round_half_even
from tariffscope.operators.behavior import FEATURES, LABEL, VALUE_COLUMNS
from tariffscope.operators.ordering import DEFAULT_BUCKETS, positions, seeded_hash

SIXTY_TWENTY_TWENTY = (("test", 0.2), ("validation", 0.2))
EIGHTY_TWENTY = (("test", 0.2),)
EIGHTY_TEN_TEN = (("test", 0.1), ("validation", 0.1))


def _ordered(df: DataFrame, strata, values, seed: int, buckets: int) -> DataFrame:
    """Position rows within strata by (seeded hash, values). Buckets are the top
    bits of the hash, so they follow the hash order and the positions do not
    depend on how many buckets are used."""
    bits = max(1, (buckets - 1).bit_length())
    h = seeded_hash(seed, values)
    bucket = (F.shiftright(F.col("_h"), 64 - bits) + F.lit(1 << (bits - 1))).cast("int")
    # Remaining columns break any tie left by the values, so a recomputed
    # partition (after an executor loss) numbers its rows the same way.
    rest = [c for c in df.columns if c not in values]
    order = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in list(values) + rest]
    return positions(df.withColumn("_h", h), strata, order, bucket, "_pos", 1 << bits).drop("_h")


def assign_splits(df: DataFrame, cuts=SIXTY_TWENTY_TWENTY, rest: str = "train",
                  label: str | None = LABEL, values=VALUE_COLUMNS, seed: int = 42,
                  buckets: int = DEFAULT_BUCKETS, name: str = "split") -> DataFrame:
    """Add ``split``: within each ``label`` class of n rows, each cut takes
    ``round(fraction * n)`` rows in hash order and ``rest`` takes the remainder.

    ``label=None`` splits without strata. The result does not depend on
    partitioning; the same seed and values give the same assignment.
    """
    strata = [label] if label else []
    ordered = _ordered(df, strata, list(values), seed, buckets)
    n = F.col("_pos_size").cast("double")
    expr = None
    bound = F.lit(0).cast("double")
    for split_name, fraction in cuts:
        bound = bound + F.round(n * F.lit(float(fraction)))
        cond = F.col("_pos") < bound
        expr = F.when(cond, F.lit(split_name)) if expr is None else expr.when(cond, F.lit(split_name))
    expr = expr.otherwise(F.lit(rest))
    return ordered.withColumn(name, expr).drop("_pos", "_pos_size")


def assign_folds(train: DataFrame, k: int = 5, label: str | None = LABEL, values=VALUE_COLUMNS,
                 seed: int = 42, buckets: int = DEFAULT_BUCKETS, name: str = "fold") -> DataFrame:
    """Add ``fold`` 0..k-1 so that fold sizes within each class differ by at most one."""
    strata = [label] if label else []
    ordered = _ordered(train, strata, list(values), seed + 1, buckets)
    return ordered.withColumn(name, (F.col("_pos") % F.lit(k)).cast("int")).drop("_pos", "_pos_size")


def standardize(df: DataFrame, fit_on: DataFrame, cols=FEATURES, prefix: str = "z_") -> DataFrame:
    """Z-scores with the mean and population deviation of ``fit_on`` (a deviation of
    0 scales by 1). The statistics are one aggregate row, inlined as scalar
    subqueries."""
    stats = fit_on.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    out = {}
    for c in cols:
        mean = stats.select(f"m_{c}").scalar()
        sd = stats.select(F.when(F.col(f"s_{c}") == 0, F.lit(1.0))
                          .otherwise(F.col(f"s_{c}"))).scalar()
        out[f"{prefix}{c}"] = (F.col(c) - mean) / sd
    return df.withColumns(out)


def balanced_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Per class: ``rows`` and ``weight = n / (k * rows)`` so weighted classes are equal."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        label, "rows",
        (F.sum("rows").over(everything).cast("double")
         / (F.count(F.lit(1)).over(everything) * F.col("rows"))).alias("weight"))


def with_weights(df: DataFrame, weights: DataFrame, label: str = LABEL,
                 name: str = "weight") -> DataFrame:
    """Attach class weights (one small row per class) to each row."""
    return df.join(weights.select(label, F.col("weight").alias(name)), label, "left")


def class_balance(df: DataFrame, split: str = "split", label: str = LABEL, digits: int = 3) -> DataFrame:
    """Class shares within each split, rounded half to even."""
    counts = df.groupBy(split, label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(split))
    return counts.select(split, label, "rows",
                         round_half_even(F.col("rows") / total, digits).alias("share"))


def split_sizes(df: DataFrame, features=("minutes", "messages", "mb_used", "usage_total"),
                split: str = "split") -> DataFrame:
    """Row count and feature count per split."""
    return (df.groupBy(split).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("features", F.lit(len(features)).cast("int")))
