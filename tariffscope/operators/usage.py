"""Monthly usage rollups.

Every rollup is one hash aggregation keyed by (user_id, month): Spark combines
rows map-side before the shuffle, so a subscriber holding a large share of the
records (a machine line pinging all day) costs one partial row per task and
month, not a hot partition. Merging calls, messages and sessions is a tagged
union feeding a single aggregation, which needs one shuffle where chained full
outer joins would need three.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.functions.billing import billable_minutes
from tariffscope.functions.dates import month_of_year, year_month
from tariffscope.functions.numeric import EXACT_SUM_TYPE, coerce_numeric, exact_sum, nan_to_null

MONTH_KEYS = ("year_month", "month_of_year")
KEY = ["user_id", "month"]


def month_column(date_text: Column | str, month_key: str = "year_month") -> Column:
    """The month grouping key of a record: ``YYYY-MM`` text or month number 1-12."""
    if month_key == "year_month":
        return year_month(date_text)
    if month_key == "month_of_year":
        return month_of_year(date_text)
    raise ValueError(f"unknown month key {month_key!r}; expected one of {MONTH_KEYS}")


def call_records(calls: DataFrame, rounding: str = "none", month_key: str = "year_month",
                 date_col: str = "date_text", duration_col: str = "duration") -> DataFrame:
    """One row per call: user_id, month and the minutes it bills under ``rounding``.

    Raw minutes are carried as an exact decimal so that monthly sums are
    independent of row order; rounded minutes are whole numbers.
    """
    minutes = billable_minutes(duration_col, rounding)
    if rounding == "none":
        minutes = minutes.cast(EXACT_SUM_TYPE)
    return calls.select(
        F.col("user_id"),
        month_column(date_col, month_key).alias("month"),
        minutes.alias("total_minutes"),
    )


def messages_counted(messages: DataFrame, count_mode: str = "auto") -> Column:
    """How many messages a row of ``messages`` stands for.

    ``rows`` counts every row; ``id`` counts rows with a non-NULL id; ``sum`` takes the
    per-row ``messages`` count column of exports that are counted already. ``auto`` is
    ``sum`` where that column exists, else ``rows``.
    """
    if count_mode == "auto":
        count_mode = "sum" if "messages" in messages.columns else "rows"
    if count_mode == "rows":
        return F.lit(1).cast("bigint")
    if count_mode == "id":
        return F.when(F.col("id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    if count_mode == "sum":
        return F.col("messages").cast("bigint")
    raise ValueError(f"unknown message count mode {count_mode!r}")


def message_records(messages: DataFrame, count_mode: str = "auto", month_key: str = "year_month",
                    date_col: str = "date_text") -> DataFrame:
    """One row per message record with the count it contributes (see ``messages_counted``)."""
    return messages.select(
        F.col("user_id"), month_column(date_col, month_key).alias("month"),
        messages_counted(messages, count_mode).alias("messages_sent"))


def data_records(internet: DataFrame, month_key: str = "year_month",
                 date_col: str = "date_text", mb_col: str = "mb_used") -> DataFrame:
    """One row per data session with its megabytes as an exact decimal."""
    return internet.select(
        F.col("user_id"), month_column(date_col, month_key).alias("month"),
        nan_to_null(F.col(mb_col)).cast(EXACT_SUM_TYPE).alias("data_volume_mb"))


def _finish(name: str, dtype) -> Column:
    total = F.coalesce(F.sum(name), F.lit(0))
    if isinstance(dtype, str) and dtype.startswith("decimal"):
        return total.cast("double").alias(name)
    return total.cast("bigint").alias(name)


def rollup(records: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Sum the measure columns of per-record rows by (user_id, month).

    Missing measures (NULL) add 0, so a month with no rows of a service shows 0.
    NULL months form one group per user, as NULL grouping keys do in SQL.
    """
    measures = measures or [c for c in records.columns if c not in KEY]
    types = dict(records.dtypes)
    return records.groupBy(*KEY).agg(*[_finish(m, types[m]) for m in measures])


def merge_usage(*record_frames: DataFrame) -> DataFrame:
    """Outer-merge usage frames on (user_id, month), with missing services as 0.

    Inputs may be per-record rows or already aggregated rollups: both are summed,
    so the result equals a chain of full outer joins with gaps filled by 0.
    """
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), record_frames)
    order = [c for c in ("total_minutes", "messages_sent", "data_volume_mb") if c in union.columns]
    return rollup(union, order + [c for c in union.columns if c not in KEY and c not in order])


def monthly_minutes(calls: DataFrame, rounding: str = "none",
                    month_key: str = "year_month") -> DataFrame:
    """Call minutes per subscriber and month (``total_minutes``)."""
    return rollup(call_records(calls, rounding, month_key))


def monthly_messages(messages: DataFrame, count_mode: str = "auto",
                     month_key: str = "year_month") -> DataFrame:
    """Messages sent per subscriber and month (``messages_sent``)."""
    return rollup(message_records(messages, count_mode, month_key))


def monthly_data(internet: DataFrame, month_key: str = "year_month") -> DataFrame:
    """Megabytes per subscriber and month (``data_volume_mb``)."""
    return rollup(data_records(internet, month_key))


def monthly_call_count(calls: DataFrame, month_key: str = "year_month") -> DataFrame:
    """Number of call rows per subscriber and month (``calls_made``), whatever their duration."""
    return (calls.select("user_id", month_column("date_text", month_key).alias("month"))
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("calls_made")))


def monthly_rollup(df: DataFrame, date_col: str, value: str, aggregates: dict[str, str],
                   key: str = "user_id", month_key: str = "year_month") -> DataFrame:
    """Aggregate any measure by ``key`` and the month of ``date_col``, in one pass.

    ``aggregates`` maps output columns to ``rows`` (all rows of the group), ``sum``, ``mean``,
    ``min`` or ``max`` of ``value``. NULL and NaN values are skipped, as is text that isn't a
    number. Where none is left, the sum is 0 and the others are NULL. Sums are exact, so
    results don't depend on partitioning. Rows with a NULL key are dropped; unreadable dates
    give one NULL month per key.
    """
    v = F.col("_value")
    known = {"rows": F.count(F.lit(1)), "sum": exact_sum(v), "min": F.min(v), "max": F.max(v),
             "mean": F.try_divide(exact_sum(v), F.count(v).cast("double"))}
    unknown = sorted(set(aggregates.values()) - set(known))
    if unknown:
        raise ValueError(f"unknown aggregates {unknown}; expected some of {sorted(known)}")
    return (df.where(F.col(key).isNotNull())
            .select(F.col(key), month_column(date_col, month_key).alias("month"),
                    coerce_numeric(value, None).alias("_value"))
            .groupBy(key, "month").agg(*[known[a].alias(name) for name, a in aggregates.items()]))


def usage_by_user_month(calls: DataFrame, messages: DataFrame, internet: DataFrame,
                        rounding: str = "none", month_key: str = "year_month",
                        count_mode: str = "auto") -> DataFrame:
    """Merged monthly usage of standardised usage tables in one aggregation."""
    return merge_usage(call_records(calls, rounding, month_key),
                       message_records(messages, count_mode, month_key),
                       data_records(internet, month_key))
