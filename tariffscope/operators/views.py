"""The SQL analysis views: call-anchored monthly usage with tariff terms, and
four per-plan summaries over it.

``monthly_usage`` keeps one row per subscriber and month in which the
subscriber has calls, plus one NULL-month row for a subscriber without calls;
message counts and data volume of the same month are looked up. The lookups are
written as one aggregation joined on (user_id, month) rather than correlated
subqueries, so both sides are hash-partitioned the same way and the join needs
no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.operators.billing import TARIFF_COLUMNS, tariff_terms
from tariffscope.operators.usage import call_records, data_records, merge_usage, message_records

VIEW_COLUMNS = (["user_id", "month", "plan", "city", "total_minutes", "messages_sent",
                 "data_volume_mb"] + list(TARIFF_COLUMNS))

# Per-plan summaries published over the plan_features view (Spark SQL).
SUMMARY_VIEWS = {
    "average_usage": """
        SELECT plan, AVG(total_minutes) AS avg_minutes, AVG(messages_sent) AS avg_messages,
               AVG(data_volume_mb) AS avg_data_mb
        FROM plan_features GROUP BY plan""",
    "plan_comparison": """
        SELECT plan, AVG(usd_monthly_pay) AS avg_base_fee
        FROM plan_features GROUP BY plan""",
    "total_usage_summary": """
        SELECT plan, SUM(total_minutes) AS total_minutes, SUM(messages_sent) AS total_messages,
               SUM(data_volume_mb) AS total_data_mb
        FROM plan_features GROUP BY plan""",
    "ab_testing_metrics": """
        SELECT plan, AVG(data_volume_mb) AS avg_mb, AVG(total_minutes) AS avg_minutes
        FROM plan_features GROUP BY plan""",
}


def monthly_usage(users: DataFrame, calls: DataFrame, messages: DataFrame,
                  internet: DataFrame) -> DataFrame:
    """Call-anchored usage per subscriber and month (standardised usage inputs)."""
    call_months = merge_usage(call_records(calls))
    other = merge_usage(message_records(messages), data_records(internet)) \
        .where(F.col("month").isNotNull())
    per_month = (call_months.join(other, ["user_id", "month"], "left")
                 .select("user_id", "month", "total_minutes",
                         F.coalesce("messages_sent", F.lit(0).cast("bigint")).alias("messages_sent"),
                         F.coalesce("data_volume_mb", F.lit(0.0)).alias("data_volume_mb")))
    anchored = users.select("user_id", "plan", "city").join(per_month, "user_id", "left")
    return anchored.select(
        "user_id", "plan", "city", "month",
        F.coalesce("total_minutes", F.lit(0.0)).alias("total_minutes"),
        F.coalesce("messages_sent", F.lit(0).cast("bigint")).alias("messages_sent"),
        F.coalesce("data_volume_mb", F.lit(0.0)).alias("data_volume_mb"))


def plan_features(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """``monthly_usage`` plus the seven tariff terms, NULL where no tariff matches."""
    terms = tariff_terms(plans)
    joined = usage.join(terms, usage["plan"] == terms["plan_name"], "left")
    return joined.select(*VIEW_COLUMNS)


def register_views(spark: SparkSession, users: DataFrame, calls: DataFrame,
                   messages: DataFrame, internet: DataFrame, plans: DataFrame) -> list[str]:
    """Publish the six analysis views as session temp views for SQL users."""
    usage = monthly_usage(users, calls, messages, internet)
    usage.createOrReplaceTempView("monthly_usage")
    plan_features(usage, plans).createOrReplaceTempView("plan_features")
    for name, sql in SUMMARY_VIEWS.items():
        spark.sql(sql).createOrReplaceTempView(name)
    return ["monthly_usage", "plan_features", *SUMMARY_VIEWS]
