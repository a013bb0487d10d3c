"""Jobs publishing and reading the SQL analysis views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.operators.views import register_views
from tariffscope.sources.tables import load_usage_tables


def publish_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the six analysis views over the tables in ``data_dir``."""
    t = load_usage_tables(spark, data_dir)
    return register_views(spark, t.users, t.calls, t.messages, t.internet, t.plans)


def analysis_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main view: each subscriber's call months with usage and tariff terms."""
    publish_views(spark, data_dir)
    return spark.table("plan_features")


def average_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average minutes, messages and MB per plan over the usage view."""
    publish_views(spark, data_dir)
    return spark.table("average_usage")


def plan_base_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average base fee per plan over the usage view (NULL without a tariff)."""
    publish_views(spark, data_dir)
    return spark.table("plan_comparison")


def total_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total minutes, messages and MB per plan over the usage view."""
    publish_views(spark, data_dir)
    return spark.table("total_usage_summary")


def ab_testing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average MB and minutes per plan, inputs to plan A/B comparison."""
    publish_views(spark, data_dir)
    return spark.table("ab_testing_metrics")
