"""Streaming usage rollups and call ingest.

Both jobs keep their progress and state in a checkpoint folder, so a stopped
job restarts where it left off: each input file is processed exactly once,
state is restored, and the sinks are idempotent per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.operators.usage import KEY, call_records, data_records, message_records
from tariffscope.sources.tables import standardize_usage
from tariffscope.sources.upsert import upsert_by_key

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep large streaming state (all seen ids, all user-months) in RocksDB on the
    executors' disks rather than in JVM memory, unless the cluster chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB)


def running_usage(calls: DataFrame, messages: DataFrame, internet: DataFrame,
                  users: DataFrame, plans: DataFrame) -> DataFrame:
    """Streaming per subscriber-month totals of three usage streams.

    The same per-record projections as the batch rollup feed one stateful
    aggregation, so the final state equals the batch result whatever the order
    in which records (late ones included) arrive.
    """
    t = standardize_usage(calls, messages, internet, users, plans)
    union = (call_records(t.calls)
             .unionByName(message_records(t.messages), allowMissingColumns=True)
             .unionByName(data_records(t.internet), allowMissingColumns=True))
    return union.groupBy(*KEY).agg(
        F.coalesce(F.sum("total_minutes"), F.lit(0)).cast("double").alias("total_minutes"),
        F.coalesce(F.sum("messages_sent"), F.lit(0)).cast("bigint").alias("messages_sent"),
        F.coalesce(F.sum("data_volume_mb"), F.lit(0)).cast("double").alias("data_volume_mb"))


def run_usage_totals(totals: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None):
    """Start the running-totals query: each micro-batch's updated (user, month) rows
    are upserted into a month-partitioned table at ``table_path``."""
    def merge(batch: DataFrame, _epoch: int) -> None:
        upsert_by_key(batch, table_path, KEY, "month")

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def dedupe_calls(calls: DataFrame) -> DataFrame:
    """Call records with re-sent copies (same id) dropped; dates stay text."""
    return calls.select("id", "user_id", "call_date", "duration").dropDuplicates(["id"])


def run_calls_ingest(calls: DataFrame, table: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None,
                     location: str | None = None):
    """Append each id's first record to catalog table ``table`` (exactly once per file);
    with ``location`` the table's files live there."""
    writer = (dedupe_calls(calls).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint))
    if location:
        writer = writer.option("path", location)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "1 minute")
    return writer.toTable(table)
