"""Churn and retention: of the behaviour snapshot, and from month to month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.billing import round_half_up
from tariffscope.functions.dates import month_index, month_of_index, year_month
from tariffscope.functions.numeric import nan_to_null, usage_total
from tariffscope.operators.behavior import one_per_subscriber
from tariffscope.operators.ordering import running_sums
from tariffscope.sources.tables import UsageTables


def _churn_rate(users: str, digits: int = 4) -> Column:
    return round_half_up(F.try_divide(F.col("churned_users").cast("double"), F.col(users).cast("double")), digits)


def user_activity(behavior: DataFrame) -> DataFrame:
    """``last_activity`` per (user_id, is_ultra): 0 when summed calls, messages and MB
    are all exactly 0, else 1. NULL and NaN are skipped; a sum over no values is
    not 0, so such a pair counts as active. Minutes are ignored."""
    sums = behavior.groupBy("user_id", "is_ultra").agg(
        F.sum("calls").alias("c"), F.sum("messages").alias("m"),
        F.sum(nan_to_null(F.col("mb_used"))).alias("b"))
    inactive = (F.col("c") == 0) & (F.col("m") == 0) & (F.col("b") == 0)
    return sums.select("user_id", "is_ultra",
                       F.when(inactive, F.lit(0)).otherwise(F.lit(1)).alias("last_activity"))


def churn_by_plan(activity: DataFrame, digits: int = 4) -> DataFrame:
    """Per label: distinct subscribers, inactive pairs, churn rate (half up to
    ``digits`` places) and retention = 1 - the rounded churn rate."""
    # Activity rows are unique per (user_id, is_ultra), so within one label the
    # distinct subscriber count is the row count (no distinct aggregation needed).
    per_label = activity.groupBy("is_ultra").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.count(F.when(F.col("last_activity") == 0, F.lit(1))).alias("churned_users"))
    return (per_label.withColumn("churn_rate", _churn_rate("total_users", digits))
            .withColumn("retention_rate", F.lit(1.0) - F.col("churn_rate"))
            .select(F.col("is_ultra").cast("int").alias("is_ultra"), "total_users",
                    "churned_users", "churn_rate", "retention_rate"))


def retention_comparison(churn: DataFrame) -> DataFrame:
    """One row with both labels' churn and retention and the plan that retains better;
    a tie or a missing premium label goes to the basic plan."""
    def of(label, col):
        return F.max(F.when(F.col("is_ultra") == label, F.col(col)))
    both = churn.agg(of(0, "churn_rate").alias("basic_churn"), of(1, "churn_rate").alias("premium_churn"),
                     of(0, "retention_rate").alias("basic_retention"),
                     of(1, "retention_rate").alias("premium_retention"))
    premium_wins = F.coalesce(F.col("premium_retention") > F.col("basic_retention"), F.lit(False))
    return both.withColumn("better_plan",
                           F.when(premium_wins, F.lit("premium")).otherwise(F.lit("basic")))


def churn_by_usage_decile(behavior: DataFrame) -> DataFrame:
    """Churn share per tenth of subscribers, by minutes + messages + MB.

    Copies of a subscriber count once. Equal usage always shares a decile, so a decile can be
    missing; subscribers whose usage is unknown form a row with a NULL decile. Subscribers are
    first counted per distinct usage, and only those counts are put in order.
    """
    each = one_per_subscriber(behavior)
    inactive = (F.col("calls") == 0) & (F.col("messages") == 0) & (nan_to_null("mb_used") == 0)
    usage = F.round(nan_to_null(usage_total()), 2)
    counts = each.groupBy((usage + F.lit(0.0)).alias("usage")).agg(
        F.count(F.lit(1)).alias("total_users"), F.count_if(inactive).alias("churned_users"))
    counts = counts.withColumn("known", F.when(F.col("usage").isNotNull(), F.col("total_users")).otherwise(0))
    lower = running_sums(counts, [F.col("usage").asc_nulls_last()], {"below": "known"})
    decile = F.when(F.col("usage").isNotNull(), F.expr("1 + (10 * below) div below_total"))
    return (lower.groupBy(decile.cast("int").alias("decile"))
            .agg(F.sum("total_users").alias("total_users"), F.sum("churned_users").alias("churned_users"))
            .withColumn("churn_rate", _churn_rate("total_users")))


def active_months(tables: UsageTables) -> DataFrame:
    """Distinct (user_id, month) with a call, a message or a session that moved data."""
    moved = tables.internet.where(nan_to_null("mb_used") > 0)
    rows = [df.select("user_id", year_month("date_text").alias("month")) for df in (tables.calls, tables.messages, moved)]
    return reduce(DataFrame.unionByName, rows).where("month is not null").distinct()


def monthly_churn_by_plan(tables: UsageTables) -> DataFrame:
    """Per month and plan: who is active, who left since the month before, who joined and
    who came back.

    A subscriber's active months are compared with their neighbours in time. Each gives one
    entry in its own month and one in the next, where the subscriber is either still active or
    has churned. Subscribers without a row in ``users`` count under a NULL plan.
    """
    timeline = Window.partitionBy("user_id").orderBy("at")
    months = active_months(tables).select("user_id", month_index("month").alias("at")).select(
        "user_id", "at", F.lag("at").over(timeline).alias("earlier"), F.lead("at").over(timeline).alias("later"))
    stayed = F.coalesce(F.col("later") == F.col("at") + 1, F.lit(False))
    returned = F.coalesce(F.col("earlier") < F.col("at") - 1, F.lit(False))

    def entry(at: Column, **flags: Column) -> Column:
        names = ("active_users", "previous_users", "churned_users", "new_users", "returned_users")
        return F.struct(at.alias("at"), *[flags.get(n, F.lit(False)).cast("int").alias(n) for n in names])

    entries = months.join(tables.users.select("user_id", "plan"), "user_id", "left").select("plan", F.explode(F.array(
        entry(F.col("at"), active_users=F.lit(True), new_users=F.col("earlier").isNull(), returned_users=returned),
        entry(F.col("at") + 1, previous_users=F.lit(True), churned_users=~stayed))).alias("e")).select("plan", "e.*")
    counts = entries.groupBy("at", "plan").agg(*[F.sum(c).alias(c) for c in entries.columns if c not in ("at", "plan")])
    # One row per month and plan is left, so the latest active month is found in one small window.
    last = F.max(F.when(F.col("active_users") > 0, F.col("at"))).over(Window.partitionBy())
    return counts.withColumn("last", last).where("at <= last").select(
        month_of_index("at").alias("month"), "plan", "active_users", "previous_users", "churned_users",
        _churn_rate("previous_users").alias("churn_rate"), "new_users", "returned_users")
