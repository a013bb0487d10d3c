"""Revenue summaries over billed subscriber-months.

Observations are subscriber-months: one subscriber's months count as separate
observations, as the profitability reports define ARPU.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.numeric import exact_sum

REGION_PATTERN = "NY-NJ"


def in_region(city: Column | str, pattern: str = REGION_PATTERN, ignore_case: bool = True) -> Column:
    """True when ``city`` contains ``pattern`` (a regular expression); NULL city is False."""
    c = F.col(city) if isinstance(city, str) else city
    regex = ("(?i)" if ignore_case else "") + pattern
    return F.coalesce(c.rlike(regex), F.lit(False))


def filter_plan(df: DataFrame, plan: str, plan_col: str = "plan", ignore_case: bool = True) -> DataFrame:
    """Rows of one plan, compared with or without case (spaces always matter)."""
    c = F.lower(F.col(plan_col)) if ignore_case else F.col(plan_col)
    return df.where(c == (plan.lower() if ignore_case else plan))


def revenue_summary(billed: DataFrame, by=("plan",), value: str = "monthly_revenue") -> DataFrame:
    """Per group: ``user_months``, ``mean_revenue``, exact ``median_revenue`` and
    ``total_revenue``. Rows with a NULL group key are left out.

    Totals are summed exactly, so they do not depend on partitioning. The exact
    median keeps one counter per distinct value and group; revenue is in cents,
    so that map stays small (see ``approx_quantiles`` for unbounded values).
    """
    by = list(by)
    kept = billed.where(reduce(lambda a, b: a & b, [F.col(b).isNotNull() for b in by]))
    return (kept.groupBy(*by).agg(
        F.count(F.lit(1)).alias("user_months"),
        exact_sum(value).alias("total_revenue"),
        F.median(value).alias("median_revenue"))
        .select(*by, "user_months",
                (F.col("total_revenue") / F.col("user_months")).alias("mean_revenue"),
                "median_revenue", "total_revenue"))


def region_plan_revenue(billed: DataFrame, pattern: str = REGION_PATTERN) -> DataFrame:
    """``revenue_summary`` by plan and region (``NY-NJ`` against ``other``)."""
    labelled = billed.withColumn(
        "region", F.when(in_region("city", pattern), F.lit(pattern)).otherwise(F.lit("other")))
    return revenue_summary(labelled, by=("plan", "region"))


def overage_share_by_plan(billed: DataFrame, plans: DataFrame) -> DataFrame:
    """How often and how much subscriber-months pay beyond the base fee, per tariff.

    Only months whose plan names a tariff exactly take part (a semi join with the
    tariff table, which is broadcast by size).
    """
    tariffed = billed.join(plans.select(F.col("plan_name").alias("plan")), "plan", "left_semi")
    over = F.col("monthly_revenue") - F.col("usd_monthly_pay")

    def share(cond):
        return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))

    return tariffed.groupBy("plan").agg(
        F.count(F.lit(1)).alias("user_months"),
        share(F.col("monthly_revenue") > F.col("usd_monthly_pay")).alias("over_fee_share"),
        share(F.col("excess_minutes") > 0).alias("minutes_over_share"),
        share(F.col("excess_messages") > 0).alias("messages_over_share"),
        share(F.col("excess_data_gb") > 0).alias("data_over_share"),
        exact_sum(over).alias("overage_revenue"),
    ).select("plan", "user_months", "over_fee_share", "minutes_over_share",
             "messages_over_share", "data_over_share",
             (F.col("overage_revenue") / F.col("user_months")).alias("mean_overage"),
             "overage_revenue")


def revenue_by_month(billed: DataFrame) -> DataFrame:
    """Per (month, plan): distinct billed ``users``, ``revenue`` and ``arpu``."""
    kept = billed.where(F.col("plan").isNotNull() & F.col("month").isNotNull())
    return (kept.groupBy("month", "plan")
            .agg(F.count_distinct("user_id").alias("users"), exact_sum("monthly_revenue").alias("revenue"))
            .withColumn("arpu", F.col("revenue") / F.col("users")))


def user_revenue_totals(billed: DataFrame) -> DataFrame:
    """Per subscriber: plan, city, months billed, lifetime and mean monthly revenue.

    Plan and city depend on the subscriber alone, so they join the grouping key;
    that keeps the aggregation hash-based (no text in aggregation buffers).
    """
    return (billed.groupBy("user_id", "plan", "city").agg(
        F.count(F.lit(1)).alias("months_billed"),
        exact_sum("monthly_revenue").alias("total_revenue"))
        .withColumn("mean_revenue", F.col("total_revenue") / F.col("months_billed")))


def top_revenue_users(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` subscribers with the highest lifetime revenue per plan (ties: smaller id).

    The ``row_number() <= k`` filter lets Spark keep only k rows per plan in each
    task before the shuffle, so a plan with billions of subscribers still moves
    k rows per task.
    """
    w = Window.partitionBy("plan").orderBy(F.col("total_revenue").desc(), F.col("user_id").asc())
    return (totals.where(F.col("plan").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("plan", F.col("rank").cast("int").alias("rank"), "user_id",
                    "total_revenue", "months_billed"))


def usage_by_plan_month(billed: DataFrame) -> DataFrame:
    """Mean minutes, messages and MB by plan and month (both non-NULL)."""
    return (billed.where(F.col("plan").isNotNull() & F.col("month").isNotNull())
            .groupBy("plan", "month").agg(
                F.count(F.lit(1)).alias("user_months"),
                F.avg("total_minutes").alias("avg_minutes"),
                F.avg("messages_sent").alias("avg_messages"),
                F.avg("data_volume_mb").alias("avg_data_mb")))


def revenue_by_city(billed: DataFrame) -> DataFrame:
    """Per (plan, city as stored, NULL its own group): billed subscribers,
    subscriber-months, total revenue, mean revenue per subscriber-month and
    revenue per subscriber, for regional pricing."""
    kept = billed.where(F.col("plan").isNotNull())
    return (kept.groupBy("plan", "city").agg(
        F.count_distinct("user_id").alias("subscribers"),
        F.count(F.lit(1)).alias("user_months"),
        exact_sum("monthly_revenue").alias("total_revenue"))
        .select("plan", "city", "subscribers", "user_months", "total_revenue",
                (F.col("total_revenue") / F.col("user_months")).alias("mean_revenue"),
                (F.col("total_revenue") / F.col("subscribers")).alias("revenue_per_subscriber")))
