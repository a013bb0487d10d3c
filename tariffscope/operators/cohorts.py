"""How long cohorts of subscribers stay, and what they bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.dates import month_index, month_of_index
from tariffscope.functions.numeric import EXACT_SUM_TYPE, nan_to_null


def cohort_lifetime_value(billed: DataFrame) -> DataFrame:
    """Retention and revenue so far of subscribers by plan, first billed month and age.

    Ages run from 0 to the latest month in the data, also where nobody is billed. Bills
    without a month are left out; a NULL plan is a group of its own. Bills are summed once, to
    one row per plan, cohort and month; all that follows works on that small table.
    """
    dated = billed.where("month is not null").select("user_id", "plan", month_index("month").alias("at"), "monthly_revenue")
    dated = dated.withColumn("since", F.min("at").over(Window.partitionBy("user_id")))
    months = dated.groupBy("plan", "since", "at").agg(
        F.count(F.lit(1)).alias("users"), F.sum(nan_to_null("monthly_revenue").cast(EXACT_SUM_TYPE)).alias("revenue"))
    cohorts = months.withColumn("last", F.max("at").over(Window.partitionBy())).groupBy("plan", "since", "last").agg(
        F.map_from_entries(F.collect_list(F.struct("at", F.struct("users", "revenue")))).alias("months"))
    aged = cohorts.select("plan", "since", F.col("months")[F.col("since")]["users"].alias("cohort_users"), "months",
                          F.explode(F.sequence("since", "last")).alias("at"))
    so_far = Window.partitionBy("plan", "since").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    month = F.col("months")[F.col("at")]
    grid = aged.select("plan", "since", "at", "cohort_users", F.coalesce(month["users"], F.lit(0)).alias("active_users"),
                       F.coalesce(month["revenue"], F.lit(0)).alias("revenue"))
    return grid.withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast("double")).select(
        "plan", month_of_index("since").alias("cohort"), (F.col("at") - F.col("since")).cast("int").alias("age"), "cohort_users",
        "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention_rate"), "cumulative_revenue",
        (F.col("cumulative_revenue") / F.col("cohort_users")).alias("revenue_per_user"))
