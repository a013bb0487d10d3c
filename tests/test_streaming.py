"""Streaming jobs survive stop and restart without loss or double counting."""

import os

from pyspark.sql import functions as F

from tariffscope.operators.usage import usage_by_user_month
from tariffscope.sources.tables import read_table, standardize_usage
from tariffscope.streaming import usage as su


def _split_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in row order (oldest first)."""
    numbered = df.withColumn("_n", F.monotonically_increasing_id())
    n = numbered.count()
    ordered = numbered.orderBy("_n").collect()
    step = -(-n // parts)
    schema = df.schema
    for k in range(parts):
        chunk = [r[:-1] for r in ordered[k * step:(k + 1) * step]]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part{k:02d}")


def test_usage_totals_restart_equals_batch(spark, sf001, tmp_path):
    names = ("calls", "messages", "internet")
    tables = {n: read_table(spark, sf001, n) for n in names}
    for n in names:
        _split_files(spark, tables[n], str(tmp_path / n), 4)
    users, plans = read_table(spark, sf001, "users"), read_table(spark, sf001, "plans")
    table, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    # First run sees only two of four files per stream, then stops.
    for run in (0, 1):
        streams = {}
        for n in names:
            pattern = "part0[01]" if run == 0 else "part*"
            streams[n] = (spark.readStream.schema(tables[n].schema).option("maxFilesPerTrigger", 1)
                          .parquet(str(tmp_path / n / pattern)))
        q = su.run_usage_totals(su.running_usage(streams["calls"], streams["messages"],
                                                 streams["internet"], users, plans), table, ckpt)
        q.awaitTermination()
    got = spark.read.parquet(table).select("user_id", "month", "total_minutes", "messages_sent",
                                           "data_volume_mb")
    t = standardize_usage(tables["calls"], tables["messages"], tables["internet"], users, plans)
    want = usage_by_user_month(t.calls, t.messages, t.internet)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_calls_ingest_restart_drops_copies(spark, sf001, tmp_path):
    calls = read_table(spark, sf001, "calls")
    folder = str(tmp_path / "calls")
    _split_files(spark, calls, folder, 3)
    ckpt = str(tmp_path / "ckpt")
    table = "tariffscope_calls_restart"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    for pattern in ("part00", "part*"):
        stream = spark.readStream.schema(calls.schema).parquet(os.path.join(folder, pattern))
        su.run_calls_ingest(stream, table, ckpt).awaitTermination()
    got = spark.table(table)
    assert got.count() == calls.select("id").distinct().count()
    assert got.select("id").distinct().count() == got.count()
