"""Billing jobs: the billed subscriber-month table and the profitability reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.operators import allowances, billing, distributions, hypothesis, refunds, repricing, revenue, unbilled
from tariffscope.operators.billing import bill_user_months
from tariffscope.functions.billing import billable_minutes
from tariffscope.functions.numeric import EXACT_SUM_TYPE, exact_sum
from tariffscope.operators.usage import (
    call_records,
    data_records,
    merge_usage,
    message_records,
    month_column,
    usage_by_user_month,
)
from tariffscope.session import output_dir, report_path
from tariffscope.sources.files import write_csv, write_parquet, write_report
from tariffscope.sources.upsert import upsert_by_key
from tariffscope.sources.tables import UsageTables, load_usage_tables

# Minute rules compared by the rounding report, in report order.
RULES = ("none", "ceil_min1", "ceil_zero_to_one")


def billed_user_months(spark: SparkSession, data_dir: str, rounding: str = "none",
                       month_key: str = "year_month", digits: int | None = 2) -> DataFrame:
    """Billed subscriber-months straight from the raw tables in ``data_dir``."""
    return bill_user_months(load_usage_tables(spark, data_dir), rounding, month_key, digits)


def export_features(billed: DataFrame, path: str) -> DataFrame:
    """Write the billed table as Parquet and as CSV with a header, overwriting both.

    The Parquet copy is written first, partitioned by month so that monthly
    reports read only their months, and the CSV is produced from it, so the
    billing plan runs once. Returns the table read back from Parquet.
    """
    spark = billed.sparkSession
    target = f"{path}/features_user_month.parquet"
    write_parquet(billed, target, partition_by=["month"])
    stored = spark.read.schema(billed.schema).parquet(target).select(*billed.columns)
    write_csv(stored, f"{path}/features_user_month.csv")
    return stored


def features_user_month(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bill every subscriber-month with usage and export the table as Parquet and CSV."""
    out = out or output_dir(spark)
    return export_features(billed_user_months(spark, data_dir), out)


@dataclass
class ProfitabilityReport:
    """Revenue per plan with the tests and chart data that go with it, as stored."""

    bills: DataFrame
    summary: DataFrame
    plan_test: DataFrame
    region_test: DataFrame
    histogram: DataFrame
    density: DataFrame


def profitability_report(billed: DataFrame, folder: str) -> ProfitabilityReport:
    """Plan summary, plan and region Welch tests, revenue histogram and density.

    The bills are written to ``folder`` first, so billing runs once; every other table is
    computed from them and written beside them under its name.
    """
    bills = write_report({"bills": billed}, folder)["bills"]
    return ProfitabilityReport(bills, **write_report({
        "summary": revenue.revenue_summary(bills),
        "plan_test": hypothesis.plan_revenue_test(bills),
        "region_test": hypothesis.region_revenue_test(bills),
        "histogram": distributions.histogram(bills, "monthly_revenue"),
        "density": distributions.density_curve(bills, "monthly_revenue")}, folder))


def plan_profitability_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Revenue per plan when each call bills whole minutes, at least one.

    Writes all tables of the report to ``out``, a fresh folder by default.
    """
    billed = billed_user_months(spark, data_dir, "ceil_min1")
    return profitability_report(billed, out or report_path(spark, "plan_profitability")).summary


@dataclass
class NotebookRun:
    """Month-of-year bills with the usage, test and trend tables derived from them."""

    bills: DataFrame
    usage_by_month: DataFrame
    plan_test: DataFrame
    region_test: DataFrame
    trend: DataFrame


NOTEBOOK_COLUMNS = ["user_id", "month", "plan", "total_minutes", "messages_sent",
                    "data_volume_mb", "monthly_revenue"]


def notebook_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills keyed by calendar month number (years merge) with unrounded revenue;
    a call whose ceiling is exactly 0 bills one minute. Keeps ``city``."""
    billed = billed_user_months(spark, data_dir, "ceil_zero_to_one", "month_of_year", None)
    return billed.withColumn("month", F.col("month").cast("int"))


def notebook_run(spark: SparkSession, data_dir: str, folder: str) -> NotebookRun:
    """The exploratory run: bills, usage by plan and month, both tests and the trend,
    each written to ``folder`` under its name."""
    bills = write_report({"bills": notebook_bills(spark, data_dir)}, folder)["bills"]
    return NotebookRun(bills.select(*NOTEBOOK_COLUMNS), **write_report({
        "usage_by_month": revenue.usage_by_plan_month(bills),
        "plan_test": hypothesis.plan_revenue_test(bills),
        "region_test": hypothesis.region_revenue_test(bills),
        "trend": distributions.linear_trend(
            bills.where(F.col("month").isNotNull()), "monthly_revenue", F.col("month"), "plan")}, folder))


def profitability_notebook(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Exploratory bills by month of year; the run's other tables are written to ``out``,
    a fresh folder by default."""
    return notebook_run(spark, data_dir, out or report_path(spark, "profitability_notebook")).bills


def rounding_rule_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan revenue under each minute rule, from one scan and one aggregation.

    Each call row carries its minutes under all three rules; the merged rollup
    sums the three columns at once, then one row per rule is priced.
    """
    t = load_usage_tables(spark, data_dir)
    per_call = t.calls.select(
        "user_id", month_column("date_text").alias("month"),
        *[billable_minutes("duration", r).cast(EXACT_SUM_TYPE if r == "none" else "bigint")
          .alias(f"m_{r}") for r in RULES])
    merged = merge_usage(per_call, message_records(t.messages), data_records(t.internet))
    stacked = merged.select(
        "user_id", "month", "messages_sent", "data_volume_mb",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"),
                                     F.col(f"m_{r}").cast("double").alias("total_minutes"))
                            for r in RULES])).alias("r"))
    stacked = stacked.select("user_id", "month", "r.rule", "r.total_minutes",
                             "messages_sent", "data_volume_mb")
    priced = billing.calculate_revenue(billing.attach_plans(
        billing.attach_users(stacked, t.users), t.plans))
    return (priced.where(F.col("plan").isNotNull())
            .groupBy("rule", "plan").agg(
                F.count(F.lit(1)).alias("user_months"),
                exact_sum("total_minutes").alias("total_minutes"),
                exact_sum("monthly_revenue").alias("total_revenue")))


def user_month_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged usage with plan, city and tariff terms, before pricing."""
    return billing.user_month_plans(load_usage_tables(spark, data_dir))


def resent_record_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber-months billed for records that were sent more than once, with their refunds."""
    return refunds.resent_record_refunds(load_usage_tables(spark, data_dir))


def allowance_exceeded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day in each month on which a subscriber began to pay beyond an allowance."""
    return allowances.allowance_exceeded_dates(load_usage_tables(spark, data_dir))


def cheapest_plan_per_subscriber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's cheapest tariff for the usage so far, and what switching would save."""
    t = load_usage_tables(spark, data_dir)
    return repricing.cheapest_plans(usage_by_user_month(t.calls, t.messages, t.internet), t.users, t.plans)


def tariff_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue under changed base fees and data prices, with subscribers staying or switching."""
    t = load_usage_tables(spark, data_dir)
    return repricing.tariff_scenarios(usage_by_user_month(t.calls, t.messages, t.internet), t.users, t.plans)


def missed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber-months billed at nothing, the reason, and what misspelt plan names cost."""
    t = load_usage_tables(spark, data_dir)
    return unbilled.unbilled_months(usage_by_user_month(t.calls, t.messages, t.internet), t.users, t.plans)


def touched_keys(new: UsageTables) -> DataFrame:
    """Distinct (user_id, month) pairs that new usage records fall into."""
    parts = [call_records(new.calls), message_records(new.messages), data_records(new.internet)]
    return (parts[0].select("user_id", "month")
            .unionByName(parts[1].select("user_id", "month"))
            .unionByName(parts[2].select("user_id", "month")).distinct())


def upsert_bills(history: UsageTables, new: UsageTables, table_path: str) -> DataFrame:
    """Re-bill the subscriber-months touched by ``new`` records over all records so
    far (``history``, which includes ``new``) and upsert them by (user_id, month)
    into the month-partitioned bill table at ``table_path``.

    Other months keep their bills. Re-running the same increment leaves the table
    unchanged. Returns the table as stored.
    """
    keys = touched_keys(new).select(F.col("user_id").alias("_u"), F.col("month").alias("_m"))

    def touched(df: DataFrame) -> DataFrame:
        # Only records of touched subscriber-months are re-billed, so an increment
        # costs in proportion to the months it touches, not to the history.
        dated = df.withColumn("_month", month_column("date_text"))
        same = (dated["user_id"] == keys["_u"]) & dated["_month"].eqNullSafe(keys["_m"])
        return dated.join(keys, same, "left_semi").drop("_month")

    relevant = UsageTables(touched(history.calls), touched(history.messages),
                           touched(history.internet), history.users, history.plans)
    changed = bill_user_months(relevant)
    upsert_by_key(changed, table_path, ["user_id", "month"], "month")
    spark = changed.sparkSession
    return spark.read.schema(changed.schema).parquet(table_path).select(*billing.FEATURE_COLUMNS)
