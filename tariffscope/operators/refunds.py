"""Refunds for usage records that were sent, and billed, more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.functions.billing import round_half_even
from tariffscope.functions.numeric import EXACT_SUM_TYPE, nan_to_null
from tariffscope.operators.billing import USAGE_COLUMNS, attach_plans, attach_users, calculate_revenue
from tariffscope.operators.usage import messages_counted, month_column
from tariffscope.sources.tables import UsageTables

#: Usage column that each record table feeds, and the name of its surplus copies.
MEASURES = {"total_minutes": "surplus_calls", "messages_sent": "surplus_messages", "data_volume_mb": "surplus_sessions"}


def counted_records(tables: UsageTables) -> DataFrame:
    """One row per record: ``measure`` (its usage column), user_id, month, the number of
    ``copies``, their ``total`` usage and the usage of ``one``.

    Rows of a table that share an id are copies. A row without an id is a record of its own
    kind: it counts in full and has no copies. Copies are combined before the shuffle, which
    goes by record, so a subscriber with very many records is spread over all tasks.
    """
    values = {"total_minutes": (tables.calls, nan_to_null(F.col("duration"))),
              "messages_sent": (tables.messages, messages_counted(tables.messages)),
              "data_volume_mb": (tables.internet, nan_to_null(F.col("mb_used")))}
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("measure"), "id", "user_id", month_column("date_text").alias("month"),
                  value.cast(EXACT_SUM_TYPE).alias("value")) for name, (df, value) in values.items()])
    known = F.col("id").isNotNull()
    return rows.groupBy("measure", "id", "user_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.min("value").alias("least")).select(
        "measure", "user_id", "month", F.when(known, F.col("n") - 1).otherwise(0).alias("copies"), "total",
        F.when(known, F.col("least")).otherwise(F.col("total")).alias("one"))


def resent_record_refunds(tables: UsageTables) -> DataFrame:
    """Bill subscriber-months with surplus copies twice, with all rows and with one row per
    record; the difference is the refund.

    Both usages come from one pass over the records. Months without copies are dropped before
    subscribers and tariffs are joined.
    """
    records = counted_records(tables)

    def of(measure: str, column: str):
        return F.coalesce(F.sum(F.when(F.col("measure") == measure, F.col(column))), F.lit(0))

    usage = records.groupBy("user_id", "month").agg(
        *[of(m, "copies").cast("bigint").alias(name) for m, name in MEASURES.items()],
        *[of(m, column).cast("bigint" if m == "messages_sent" else "double").alias(f"{bill}_{m}")
          for bill, column in (("billed", "total"), ("correct", "one")) for m in USAGE_COLUMNS],
    ).where(" + ".join(MEASURES.values()) + " > 0")
    bills = attach_plans(attach_users(usage, tables.users), tables.plans)
    for bill in ("billed", "correct"):
        used = bills.withColumns({m: F.col(f"{bill}_{m}") for m in USAGE_COLUMNS})
        bills = calculate_revenue(used).withColumnRenamed("monthly_revenue", f"{bill}_revenue")
    return bills.select("user_id", "month", "plan", *MEASURES.values(), "billed_revenue", "correct_revenue",
                        round_half_even(F.col("billed_revenue") - F.col("correct_revenue")).alias("refund"))
