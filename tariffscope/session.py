"""Session construction and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tariffscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and a UTC session zone.

    On a cluster pass ``master=None`` and let spark-submit decide; in tests pass
    ``local[N]`` together with a small ``spark.sql.shuffle.partitions``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; it must name storage every executor can
    reach (HDFS, S3, a shared mount), never a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique location under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession) -> str:
    """Where file exports go: ``tariffscope.output.dir`` if set, else the warehouse."""
    configured = spark.conf.get("tariffscope.output.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/tariffscope_exports"


def report_path(spark: SparkSession, label: str) -> str:
    """A fresh folder for the tables of one report run, beside the other exports."""
    return f"{output_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint_shared(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from the copy.

    Used where a job reads the same derived table in separate passes (for
    example global bounds, then bin counts): the derivation runs once, the
    lineage is cut, and the copy survives the loss of executors.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
