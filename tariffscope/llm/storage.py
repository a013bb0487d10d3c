"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tariffscope.session import scratch_path

Store = Callable[[DataFrame, str], DataFrame]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the stored table.

    The derivation runs a single time however often the result is read, and a lost
    executor costs only the tasks it was running: finished tables stay on shared storage.
    """
    return _written(df, scratch_path(df.sparkSession, label))


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Store]:
    """Give a function like ``stored`` whose tables are removed when the block ends.

    Whatever is derived from them must be stored by then.
    """
    paths: list[str] = []

    def keep(df: DataFrame, label: str) -> DataFrame:
        paths.append(scratch_path(spark, label))
        return _written(df, paths[-1])

    try:
        yield keep
    finally:
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
