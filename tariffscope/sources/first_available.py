"""Load each raw table from the first source that exists."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# A source is a kind label and a loader that raises when the source is absent.
Source = tuple[str, Callable[[], DataFrame]]


def catalog_source(spark: SparkSession, table: str) -> Source:
    def load() -> DataFrame:
        if not spark.catalog.tableExists(table):
            raise FileNotFoundError(table)
        return spark.table(table)
    return "catalog", load


def file_source(spark: SparkSession, path: str, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> Source:
    """A file export (any Hadoop file system). Listing happens at read time, so a
    missing path fails the load and the next source is tried."""
    def load() -> DataFrame:
        reader = spark.read.format(fmt)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load(path)
    return fmt, load


def load_first_available(name: str, sources: list[Source]) -> tuple[str, DataFrame]:
    """Return (source kind, frame) of the first source that exists."""
    for kind, load in sources:
        try:
            return kind, load()
        except FileNotFoundError:
            continue
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "TABLE_OR_VIEW_NOT_FOUND" not in str(err):
                raise
    raise FileNotFoundError(f"no source found for table {name!r}")
