"""Cleaning the per-subscriber behaviour snapshot for churn and modelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.functions.numeric import usage_total
from tariffscope.sources.tables import BEHAVIOR_COLUMNS, normalize_columns, require_columns

FEATURES = ["calls", "minutes", "messages", "mb_used"]
LABEL = "is_ultra"
VALUE_COLUMNS = FEATURES + [LABEL]
BEHAVIOR_TYPES = {"user_id": "bigint", "calls": "bigint", "minutes": "double",
                  "messages": "bigint", "mb_used": "double", "is_ultra": "int"}


def conform_behavior(df: DataFrame) -> DataFrame:
    """Rename alias columns (``mb``, ``ultra``, and ``calls`` only when ``minutes`` is
    absent), require the six standard columns and cast them to their types."""
    renamed = normalize_columns(df)
    require_columns(renamed, BEHAVIOR_COLUMNS, "behaviour snapshot")
    return renamed.select(*[F.col(c).cast(BEHAVIOR_TYPES[c]).alias(c) for c in BEHAVIOR_COLUMNS])


def deduplicate(df: DataFrame, values=VALUE_COLUMNS, key: str | None = "user_id") -> DataFrame:
    """One row per distinct combination of ``values`` (NULL matches NULL, NaN matches
    NaN), keeping the smallest ``key``; the synthetic key is not compared."""
    if key is None:
        return df.select(*values).distinct()
    return (df.groupBy(*values).agg(F.min(key).alias(key))
            .select(key, *values))


def one_per_subscriber(df: DataFrame) -> DataFrame:
    """One row per ``user_id``; its rows are copies (where they differ, the least is kept)."""
    rest = [c for c in df.columns if c != "user_id"]
    return df.groupBy("user_id").agg(F.min(F.struct(*rest)).alias("_row")).select("user_id", "_row.*").select(*df.columns)


def complete(cols) -> F.Column:
    """True when none of ``cols`` is NULL or NaN."""
    def ok(c):
        v = F.col(c)
        return v.isNotNull() & ~F.isnan(v) if c in ("minutes", "mb_used") else v.isNotNull()
    return reduce(lambda a, b: a & b, [ok(c) for c in cols])


def drop_incomplete(df: DataFrame, subset) -> DataFrame:
    """Drop rows with NULL or NaN in any ``subset`` column."""
    return df.where(complete(subset))


def clean_for_models(behavior: DataFrame, required=VALUE_COLUMNS, keep_key: bool = True) -> DataFrame:
    """De-duplicate on the five value columns, then drop rows incomplete in ``required``."""
    deduped = deduplicate(behavior, VALUE_COLUMNS, "user_id" if keep_key else None)
    return drop_incomplete(deduped, required)


def with_usage_total(df: DataFrame) -> DataFrame:
    """Add ``usage_total`` = minutes + messages + MB (no unit conversion)."""
    return df.withColumn("usage_total", usage_total())


def block_cohort_usage(behavior: DataFrame, size: int = 100) -> DataFrame:
    """Mean usage per block of ``size`` consecutive row ids, after de-duplication
    (smallest id kept) and dropping incomplete rows; blocks may be short."""
    clean = drop_incomplete(deduplicate(behavior), FEATURES)
    return (clean.groupBy(F.floor(F.col("user_id") / F.lit(size)).cast("bigint").alias("block"))
            .agg(F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(f"avg_{c}") for c in FEATURES]))


def preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """First ``n`` rows in a repeatable order (ascending, NULLs first)."""
    order_by = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
