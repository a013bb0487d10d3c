"""When subscribers use up the allowances of their tariff."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.dates import valid_date
from tariffscope.functions.numeric import EXACT_SUM_TYPE, nan_to_null
from tariffscope.operators.billing import tariff_terms
from tariffscope.operators.usage import messages_counted
from tariffscope.sources.tables import UsageTables

#: Tariff term that limits each service.
ALLOWANCES = {"minutes": "minutes_included", "messages": "messages_included", "data": "mb_per_month_included"}


def daily_usage(tables: UsageTables) -> DataFrame:
    """Exact minutes, messages and megabytes (``data``) per subscriber and day; records
    without a readable date are left out. Sums are combined before the shuffle."""
    amounts = {"minutes": (tables.calls, nan_to_null(F.col("duration"))),
               "messages": (tables.messages, messages_counted(tables.messages)),
               "data": (tables.internet, nan_to_null(F.col("mb_used")))}
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        df.select("user_id", valid_date("date_text").alias("day"), amount.cast(EXACT_SUM_TYPE).alias(service))
        for service, (df, amount) in amounts.items()])
    return rows.where("day is not null").groupBy("user_id", "day").agg(
        *[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in ALLOWANCES])


def allowance_exceeded_dates(tables: UsageTables) -> DataFrame:
    """The first day of each month on which a service's running usage exceeds its allowance.

    One row per (user_id, month, service) that exceeds it. Only subscribers whose plan names a
    tariff exactly have allowances. Running sums are rounded to two decimals and go over days,
    at most 31 rows per subscriber and month, whatever the number of records.
    """
    tariffs = tariff_terms(tables.plans).select("plan_name", *ALLOWANCES.values())
    held = tables.users.join(tariffs, F.col("plan") == F.col("plan_name")).select("user_id", *ALLOWANCES.values())
    days = daily_usage(tables).withColumn("month", F.date_format("day", "yyyy-MM")).join(held, "user_id")
    so_far = Window.partitionBy("user_id", "month").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = days.withColumns({f"{s}_so_far": F.round(F.sum(s).over(so_far), 2) for s in ALLOWANCES})
    months = running.groupBy("user_id", "month", *ALLOWANCES.values()).agg(
        *[F.min(F.when(F.col(f"{s}_so_far") > F.col(limit), F.col("day"))).alias(f"{s}_day") for s, limit in ALLOWANCES.items()],
        *[F.round(F.sum(s), 2).cast("double").alias(s) for s in ALLOWANCES])
    services = F.explode(F.array(*[
        F.struct(F.lit(s).alias("service"), F.col(limit).alias("included"), F.col(f"{s}_day").alias("exceeded_on"),
                 F.col(s).alias("month_usage")) for s, limit in ALLOWANCES.items()]))
    return months.select("user_id", "month", services.alias("s")).select("user_id", "month", "s.*").where("exceeded_on is not null")
