"""What subscribers' usage so far tells about whether they will stay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.dates import month_index, valid_date, year_month
from tariffscope.functions.numeric import exact_sum, nan_to_null
from tariffscope.sources.tables import UsageTables

#: Usage of a month: records, days with records, idle days at the month's end, minutes and megabytes.
MONTH_FEATURES = ["calls", "messages", "sessions", "days", "idle_days", "minutes", "mb_used"]
#: How the month compares with those before it.
HISTORY_FEATURES = ["months_active", "share_active", "active_before", "usual_days", "usual_records", "records_to_usual", "days_to_usual"]


def monthly_activity(tables: UsageTables) -> DataFrame:
    """Usage per subscriber and month (``at``, a running month number) with a call, a message or
    a session that moved data."""
    counts = ("calls", "messages", "sessions")

    def records(df: DataFrame, kind: str, **values):
        return df.select("user_id", F.col("date_text"), *[F.lit(int(c == kind)).alias(c) for c in counts],
                         *[values.get(v, F.lit(None)).cast("double").alias(v) for v in ("minutes", "mb_used")])

    rows = reduce(DataFrame.unionByName, [
        records(tables.calls, "calls", minutes=F.col("duration")), records(tables.messages, "messages"),
        records(tables.internet.where(nan_to_null("mb_used") > 0), "sessions", mb_used=F.col("mb_used"))])
    dated = rows.select("*", month_index(year_month("date_text")).alias("at"), valid_date("date_text").alias("day")).where("at is not null")
    return dated.groupBy("user_id", "at").agg(
        *[F.sum(c).alias(c) for c in counts], F.bit_count(F.bit_or(F.expr("shiftleft(1, day(day))"))).alias("days"),
        F.datediff(F.last_day(F.max("day")), F.max("day")).alias("idle_days"), exact_sum("minutes").alias("minutes"), exact_sum("mb_used").alias("mb_used"))


def with_history(months: DataFrame) -> DataFrame:
    """``months`` of ``monthly_activity`` with ``HISTORY_FEATURES``, which look at earlier months
    only, and ``churned``: 1 if the subscriber isn't active in the month after, else 0."""
    timeline = Window.partitionBy("user_id").orderBy("at")
    so_far = timeline.rowsBetween(Window.unboundedPreceding, 0)
    records = F.col("calls") + F.col("messages") + F.col("sessions")
    return months.withColumn("records", records).select(
        "*", F.count(F.lit(1)).over(so_far).alias("months_active"),
        (F.count(F.lit(1)).over(so_far) / (F.col("at") - F.min("at").over(so_far) + 1)).alias("share_active"),
        F.coalesce(F.lag("at").over(timeline) == F.col("at") - 1, F.lit(False)).cast("int").alias("active_before"),
        F.avg("days").over(so_far).alias("usual_days"), F.avg("records").over(so_far).alias("usual_records"),
        F.when(F.lead("at").over(timeline) == F.col("at") + 1, 0).otherwise(1).alias("churned"),
    ).select("*", (F.col("records") / F.col("usual_records")).alias("records_to_usual"),
             (F.col("days") / F.col("usual_days")).alias("days_to_usual"))
