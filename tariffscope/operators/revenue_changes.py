"""Why a plan's revenue changed from one month to the next."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.dates import month_index, month_of_index
from tariffscope.operators.billing import charges

#: Sums of unrounded bills: exact, so that they don't depend on partitioning.
BILL_SUM_TYPE = "decimal(38,12)"
SERVICES = ("minutes", "messages", "data")
AMOUNTS = ("previous_revenue", "revenue", "joined", "returned", "lost", *[f"{s}_change" for s in SERVICES])


def revenue_change_causes(billed: DataFrame, plans: DataFrame) -> DataFrame:
    """Revenue per plan and month, that of the month before, and what made the difference.

    Bills of new subscribers, of those who came back and of those who left, and for all others
    the change in their charges beyond each allowance. Covers plans with a tariff, from their
    first billed month to the latest of any plan. Bills count unrounded; those without a
    month are left out.

    Each bill is compared with its subscriber's bills before and after it. It gives one entry in
    its own month and one in the next. Entries are summed to one row per plan and month, and
    only that small table is filled up with the months that lack bills.
    """
    priced = billed.where("month is not null").join(plans.select("plan_name"), F.col("plan") == F.col("plan_name"), "left_semi")
    priced = priced.select("user_id", "plan", month_index("month").alias("at"), reduce(add, charges().values()).alias("bill"),
                           F.struct(*[charges()[s].alias(s) for s in SERVICES]).alias("extra"))
    timeline = Window.partitionBy("user_id", "plan").orderBy("at")
    bills = priced.select("*", F.lag("at").over(timeline).alias("earlier"), F.lag("extra").over(timeline).alias("extra_before"),
                          F.lead("at").over(timeline).alias("later"))
    stayed = F.coalesce(F.col("earlier") == F.col("at") - 1, F.lit(False))
    stays = F.coalesce(F.col("later") == F.col("at") + 1, F.lit(False))
    bill = F.col("bill")

    def entry(at: Column, **amounts: Column) -> Column:
        return F.struct(at.alias("at"), *[F.coalesce(amounts.get(a, F.lit(0.0)), F.lit(0.0)).cast(BILL_SUM_TYPE).alias(a) for a in AMOUNTS])

    changes = {f"{s}_change": F.when(stayed, F.col("extra")[s] - F.col("extra_before")[s]) for s in SERVICES}
    entries = bills.select("plan", F.explode(F.array(
        entry(F.col("at"), revenue=bill, joined=F.when(F.col("earlier").isNull(), bill),
              returned=F.when(F.col("earlier").isNotNull() & ~stayed, bill), **changes),
        entry(F.col("at") + 1, previous_revenue=bill, lost=F.when(~stays, -bill)))).alias("e"), (F.col("at")).alias("billed_at"))
    months = entries.groupBy("plan", "e.at").agg(*[F.sum(f"e.{a}").alias(a) for a in AMOUNTS], F.max("billed_at").alias("billed_at"))
    # One row per plan and month is left, so the latest billed month is found in one small window.
    series = months.withColumn("last", F.max("billed_at").over(Window.partitionBy())).groupBy("plan", "last").agg(
        F.min("at").alias("first"), F.map_from_entries(F.collect_list(F.struct("at", F.struct(*AMOUNTS)))).alias("by_month"))
    grid = series.select("plan", "by_month", F.explode(F.sequence("first", "last")).alias("at"))
    amount = F.col("by_month")[F.col("at")]
    return grid.select("plan", month_of_index("at").alias("month"),
                       *[F.round(F.coalesce(amount[a], F.lit(0)).cast("double"), 6).alias(a) for a in AMOUNTS])
