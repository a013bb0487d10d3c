"""Streaming jobs run over the table files of a folder until all input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tariffscope.session import scratch_path
from tariffscope.sources.tables import read_table
from tariffscope.streaming import usage as su


def _stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as a stream of files, whether it is one file or a folder of part files."""
    schema = read_table(spark, data_dir, name).schema
    return spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet*")


def stream_monthly_usage(spark: SparkSession, data_dir: str, table_path: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Running usage totals per subscriber-month from three streams, read back from
    the upserted table once every available record is processed."""
    su.use_disk_backed_state(spark)
    table_path = table_path or scratch_path(spark, "usage_totals")
    checkpoint = checkpoint or scratch_path(spark, "usage_totals_checkpoint")
    totals = su.running_usage(_stream_table(spark, data_dir, "calls"),
                              _stream_table(spark, data_dir, "messages"),
                              _stream_table(spark, data_dir, "internet"),
                              read_table(spark, data_dir, "users"),
                              read_table(spark, data_dir, "plans"))
    query = su.run_usage_totals(totals, table_path, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(table_path).select(
        "user_id", "month", "total_minutes", "messages_sent", "data_volume_mb")


def stream_calls_ingest(spark: SparkSession, data_dir: str, table: str = "tariffscope_calls_ingest",
                        checkpoint: str | None = None) -> DataFrame:
    """Ingest call records as a stream into a catalog table, one row per id.

    With a ``checkpoint`` of its own the job goes on where it stopped, in the table that it
    has filled so far; without one it starts the table afresh.
    """
    su.use_disk_backed_state(spark)
    location = None
    if checkpoint is None:
        checkpoint = scratch_path(spark, "calls_ingest_checkpoint")
        location = scratch_path(spark, table)
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    query = su.run_calls_ingest(_stream_table(spark, data_dir, "calls"), table, checkpoint, location=location)
    query.awaitTermination()
    return spark.table(table)
