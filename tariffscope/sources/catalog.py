"""Catalog tables: create, replace, append, and read back.

Tables are written through the session catalog (``saveAsTable`` /
``insertInto``), so on a cluster they land in the shared warehouse and any job
can read them by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_table(spark: SparkSession, database: str, name: str, schema: dict[str, str],
                 location: str | None = None) -> str:
    """Create ``database`` if absent, drop ``database.name`` if present and create it
    empty with the declared column types (Parquet). Returns the qualified name.

    With ``location`` the table's files live there (an external table); use a
    fresh location per load when the catalog does not outlive the session.
    """
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    cols = ", ".join(f"`{c}` {t}" for c, t in schema.items())
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {qualified} ({cols}) USING parquet{where}")
    return qualified


def table_types(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """Column names and Spark SQL types of a catalog table, in table order."""
    return [(f.name, f.dataType.simpleString()) for f in spark.table(table).schema.fields]


def append_rows(df: DataFrame, table: str) -> None:
    """Cast ``df`` by column name to the table's types and append it; a rerun
    appends the same rows again (no de-duplication)."""
    spark = df.sparkSession
    cols = [F.col(f"`{c}`").cast(t).alias(c) for c, t in table_types(spark, table)]
    df.select(*cols).write.insertInto(table)


def replace_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Create or replace a catalog table with ``df``'s rows and schema (files at
    ``location`` when given)."""
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: name, row count (every row) and stored column count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name.lower()).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
