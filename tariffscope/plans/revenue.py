"""Revenue reporting jobs over billed subscriber-months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.operators import cohorts, distributions, forecast, hypothesis, revenue, revenue_changes
from tariffscope.plans.billing import billed_user_months
from tariffscope.session import checkpoint_shared
from tariffscope.sources.tables import load_usage_tables


def usage_by_plan_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usage per plan and month: the data behind usage trend charts."""
    return revenue.usage_by_plan_month(billed_user_months(spark, data_dir))


def plan_revenue_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch test of premium minus basic monthly revenue (calls rounded up)."""
    return hypothesis.plan_revenue_test(billed_user_months(spark, data_dir, "ceil_min1"))


def region_revenue_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch test of NY-NJ minus other monthly revenue (calls rounded up)."""
    return hypothesis.region_revenue_test(billed_user_months(spark, data_dir, "ceil_min1"))


def _billed_values(spark: SparkSession, data_dir: str, value: str) -> DataFrame:
    # Histograms read their input twice (bounds, then counts); bill once and keep
    # only the two columns they need.
    return checkpoint_shared(billed_user_months(spark, data_dir).select("plan", value))


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue counts per plan in 30 shared bins."""
    return distributions.histogram(_billed_values(spark, data_dir, "monthly_revenue"), "monthly_revenue")


def data_usage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly data volume counts per plan in 30 shared bins."""
    return distributions.histogram(_billed_values(spark, data_dir, "data_volume_mb"), "data_volume_mb")


def revenue_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of monthly revenue per plan on 200 points."""
    return distributions.density_curve(billed_user_months(spark, data_dir), "monthly_revenue")


def revenue_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of monthly revenue per plan."""
    return distributions.box_summary(billed_user_months(spark, data_dir), "monthly_revenue")


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares revenue trend per plan over the running month index."""
    return distributions.revenue_trend(billed_user_months(spark, data_dir))


def region_plan_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue summary per plan, NY-NJ against other areas."""
    return revenue.region_plan_revenue(billed_user_months(spark, data_dir))


def overage_share_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how much subscriber-months pay beyond the base fee."""
    return revenue.overage_share_by_plan(billed_user_months(spark, data_dir),
                                         load_usage_tables(spark, data_dir).plans)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, billed subscribers and ARPU per month and plan."""
    return revenue.revenue_by_month(billed_user_months(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue deciles per plan (rank error well under 1%)."""
    return distributions.approx_quantiles(billed_user_months(spark, data_dir), "monthly_revenue")


def user_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime revenue and months billed per subscriber."""
    return revenue.user_revenue_totals(billed_user_months(spark, data_dir))


def top_revenue_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue subscribers of each plan."""
    return revenue.top_revenue_users(revenue.user_revenue_totals(billed_user_months(spark, data_dir)))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per plan and subscriber city."""
    return revenue.revenue_by_city(billed_user_months(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention and revenue so far per plan, first billed month and age of the cohort."""
    return cohorts.cohort_lifetime_value(billed_user_months(spark, data_dir))


def forecast_plan_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan's revenue for the next three months, and the last three as a check."""
    return forecast.forecast_revenue(billed_user_months(spark, data_dir))


def revenue_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan's monthly change in revenue, by who joined, left or used more."""
    return revenue_changes.revenue_change_causes(billed_user_months(spark, data_dir), load_usage_tables(spark, data_dir).plans)
