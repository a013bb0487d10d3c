"""Key-based upserts into a month-partitioned Parquet table.

Only the partitions (months) touched by the updates are rewritten: their
current rows minus the updated keys, plus the updates. The merged partitions
are checkpointed to the shared checkpoint folder first, so the job never reads
files it is about to replace, and a rerun with the same updates leaves the
table unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffscope.session import shared_dir


def _read_existing(df: DataFrame, path: str, schema: StructType) -> DataFrame | None:
    try:
        return df.sparkSession.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def upsert_by_key(updates: DataFrame, path: str, keys: list[str], partition_col: str) -> None:
    """Replace rows of ``path`` whose ``keys`` appear in ``updates``; insert the rest."""
    spark = updates.sparkSession
    shared_dir(spark)
    updates = updates.checkpoint(eager=True)  # read several times below
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not touched:
        return
    existing = _read_existing(updates, path, updates.schema)
    if existing is None:
        merged = updates
    else:
        values = [v for v in touched if v is not None]
        in_touched = F.col(partition_col).isin(values) if values else F.lit(False)
        if len(values) < len(touched):
            in_touched = in_touched | F.col(partition_col).isNull()
        current = existing.where(in_touched).select(*updates.columns)
        replaced = updates.select(*[F.col(k).alias(f"_new_{k}") for k in keys]).distinct()
        same_key = reduce(lambda a, b: a & b,
                          [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys])
        kept = current.join(replaced, same_key, "left_anti")
        merged = kept.unionByName(updates)
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
