"""Input and output jobs: table inventory, catalog loads, first-available sources."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.functions.dates import DATE_TEXT_PATTERN
from tariffscope.operators import distributions, hypothesis
from tariffscope.operators.behavior import BEHAVIOR_TYPES
from tariffscope.operators.ordering import assign_row_ids
from tariffscope.session import report_path, scratch_path
from tariffscope.sources import catalog
from tariffscope.sources.files import read_csv, write_report
from tariffscope.sources.first_available import catalog_source, file_source, load_first_available
from tariffscope.sources.tables import read_table

RAW_TABLES = ("calls", "messages", "internet", "users", "plans", "users_behavior")
BILLING_TABLES = ("calls", "messages", "internet", "users", "plans")


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of each raw input table."""
    return catalog.table_shapes({n: read_table(spark, data_dir, n) for n in RAW_TABLES})


def first_available_tables(spark: SparkSession, data_dir: str, database: str = "default",
                           csv_dir: str | None = None) -> dict[str, tuple[str, DataFrame]]:
    """Each raw table from its first existing source: the catalog table first, then
    the file export, for billing inputs; the export first for the behaviour
    snapshot. Exports are ``<name>.csv`` under ``csv_dir`` when given, else the
    Parquet files in ``data_dir``."""
    def export(name):
        if csv_dir:
            return file_source(spark, f"{csv_dir}/{name}.csv", "csv", {"header": "true"})
        return file_source(spark, f"{data_dir}/{name}.parquet")

    loaded = {}
    for name in RAW_TABLES:
        table = catalog_source(spark, f"{database}.{name}")
        order = [export(name), table] if name == "users_behavior" else [table, export(name)]
        loaded[name] = load_first_available(name, order)
    return loaded


def first_available_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source each raw table came from, with its row count."""
    loaded = first_available_tables(spark, data_dir)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.lit(kind).alias("source"), "rows")
        for name, (kind, df) in loaded.items()]
    return reduce(DataFrame.unionByName, parts)


def append_behavior_rerun(spark: SparkSession, data_dir: str, database: str = "tariffscope",
                          table: str = "users_behavior_loads") -> DataFrame:
    """Create an empty typed table, append the behaviour snapshot to it twice (as a
    rerun of the loader does) and read the table back."""
    name = catalog.create_table(spark, database, table, BEHAVIOR_TYPES,
                                scratch_path(spark, f"{database}.{table}"))
    rows = read_table(spark, data_dir, "users_behavior")
    catalog.append_rows(rows, name)
    catalog.append_rows(rows, name)
    return spark.table(name)


def load_behavior_export(spark: SparkSession, csv_path: str, database: str = "tariffscope",
                         table: str = "users_behavior") -> DataFrame:
    """Load a behaviour CSV export (no id column) into a freshly created typed table,
    numbering rows by their zero-based position in the file, and read it back.

    A second call recreates the table; calling ``append_rows`` again on the same
    frame appends the rows a second time, as a loader rerun would.
    """
    typed = {c: t for c, t in BEHAVIOR_TYPES.items() if c != "user_id"}
    raw = read_csv(spark, csv_path, typed, required=list(typed))
    numbered = assign_row_ids(raw, "user_id")
    name = catalog.create_table(spark, database, table, BEHAVIOR_TYPES,
                                scratch_path(spark, f"{database}.{table}"))
    catalog.append_rows(numbered, name)
    return spark.table(name)


# Declared types of the raw usage exports, in output column order.
USAGE_EXPORT_TYPES = {
    "calls": {"id": "string", "user_id": "bigint", "call_date": "string", "duration": "double"},
    "messages": {"id": "string", "user_id": "bigint", "message_date": "string"},
    "internet": {"id": "string", "user_id": "bigint", "session_date": "string", "mb_used": "double"},
}


def read_usage_exports(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Read call, message and session CSV exports by header name into typed frames.

    Column order in the files does not matter. Text columns stay text (empty
    fields become NULL); numbers that cannot be read, and ``NaN``, become NULL.
    A missing file or required column fails the read.
    """
    out = {}
    for name, path in paths.items():
        types = USAGE_EXPORT_TYPES[name]
        out[name] = read_csv(spark, path, types, required=list(types)).select(*types)
    return out


def _spark_month(col: str) -> str:
    return (f"CASE WHEN coalesce({col} RLIKE '{DATE_TEXT_PATTERN}' AND "
            f"try_to_date(substr({col}, 1, 10), 'yyyy-MM-dd') IS NOT NULL, false) "
            f"THEN substr({col}, 1, 7) END")


def billing_sql(database: str) -> str:
    """Spark SQL that rolls the catalog tables of ``database`` up by subscriber and
    month and prices them; the same rules as ``operators.billing.bill_user_months``
    (a message counts when its id is not NULL)."""
    exact = "DECIMAL(38,6)"
    return f"""
WITH usage AS (
  SELECT user_id, {_spark_month('call_date')} AS month,
         CAST(nanvl(duration, CAST(NULL AS DOUBLE)) AS {exact}) AS mins,
         CAST(0 AS BIGINT) AS msgs, CAST(NULL AS {exact}) AS mb
  FROM `{database}`.calls
  UNION ALL
  SELECT user_id, {_spark_month('message_date')}, NULL,
         CAST(CASE WHEN id IS NOT NULL THEN 1 ELSE 0 END AS BIGINT), NULL
  FROM `{database}`.messages
  UNION ALL
  SELECT user_id, {_spark_month('session_date')}, NULL, CAST(0 AS BIGINT),
         CAST(nanvl(mb_used, CAST(NULL AS DOUBLE)) AS {exact})
  FROM `{database}`.internet),
monthly AS (
  SELECT user_id, month, CAST(coalesce(sum(mins), 0) AS DOUBLE) AS total_minutes,
         sum(msgs) AS messages_sent, CAST(coalesce(sum(mb), 0) AS DOUBLE) AS data_volume_mb
  FROM usage GROUP BY user_id, month),
terms AS (
  SELECT m.*, u.plan, u.city,
         coalesce(p.minutes_included, 0) AS minutes_included,
         coalesce(p.messages_included, 0) AS messages_included,
         coalesce(p.mb_per_month_included, 0) AS mb_per_month_included,
         coalesce(p.usd_monthly_pay, 0D) AS usd_monthly_pay,
         coalesce(p.usd_per_minute, 0D) AS usd_per_minute,
         coalesce(p.usd_per_message, 0D) AS usd_per_message,
         coalesce(p.usd_per_gb, 0D) AS usd_per_gb
  FROM monthly m LEFT JOIN `{database}`.users u ON m.user_id = u.user_id
  LEFT JOIN `{database}`.plans p ON u.plan = p.plan_name),
excess AS (
  SELECT *, greatest(total_minutes - minutes_included, 0D) AS excess_minutes,
         greatest(messages_sent - messages_included, 0L) AS excess_messages,
         greatest((data_volume_mb - mb_per_month_included) / 1024D, 0D) AS excess_data_gb
  FROM terms)
SELECT user_id, month, plan, city, total_minutes, messages_sent, data_volume_mb,
       minutes_included, messages_included, mb_per_month_included, usd_monthly_pay,
       usd_per_minute, usd_per_message, usd_per_gb, excess_minutes, excess_messages, excess_data_gb,
       rint((usd_monthly_pay + excess_minutes * usd_per_minute + excess_messages * usd_per_message
             + excess_data_gb * usd_per_gb) * 100D) / 100D AS monthly_revenue
FROM excess"""


REVENUE_BY_PLAN_SPARK_SQL = """
SELECT plan, count(*) AS user_months, avg(monthly_revenue) AS mean_revenue,
       median(monthly_revenue) AS median_revenue,
       CAST(sum(CAST(monthly_revenue AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
FROM billed_user_months WHERE plan IS NOT NULL GROUP BY plan"""


@dataclass
class SqlAnalysis:
    shapes: DataFrame
    billed: DataFrame
    summary: DataFrame
    box: DataFrame
    region_test: DataFrame


def sql_analysis(spark: SparkSession, data_dir: str, folder: str, database: str = "tariffscope") -> SqlAnalysis:
    """Copy the raw billing inputs into catalog tables of ``database`` (create or
    replace), bill them with Spark SQL, and summarise revenue by plan. The bills and all
    reports are written to ``folder`` under their names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in BILLING_TABLES:
        catalog.replace_table(read_table(spark, data_dir, name), f"`{database}`.`{name}`",
                              scratch_path(spark, f"{database}.{name}"))
    shapes = catalog.table_shapes({n: spark.table(f"`{database}`.`{n}`") for n in BILLING_TABLES})
    billed = write_report({"billed": spark.sql(billing_sql(database))}, folder)["billed"]
    billed.createOrReplaceTempView("billed_user_months")
    return SqlAnalysis(billed=billed, **write_report({
        "shapes": shapes,
        "summary": spark.sql(REVENUE_BY_PLAN_SPARK_SQL),
        "box": distributions.box_summary(billed, "monthly_revenue"),
        "region_test": hypothesis.region_revenue_test(billed)}, folder))


def sql_usage_analysis(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Revenue per plan billed in Spark SQL over catalog copies of the raw tables; the
    run's other tables are written to ``out``, a fresh folder by default."""
    return sql_analysis(spark, data_dir, out or report_path(spark, "sql_usage_analysis")).summary
