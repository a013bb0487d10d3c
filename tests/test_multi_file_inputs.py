"""Tables of several part files: streams that restart, and CSV parts whose headers differ."""

from pyspark.sql import functions as F

from tariffscope.operators.ordering import assign_row_ids
from tariffscope.plans import streams
from tariffscope.sources.tables import read_table


def test_calls_ingest_of_a_folder_survives_a_restart(spark, sf001, tmp_path):
    calls = read_table(spark, sf001, "calls")
    calls.repartition(3).write.parquet(str(tmp_path / "data" / "calls.parquet"))
    runs = [streams.stream_calls_ingest(spark, str(tmp_path / "data"), "tariffscope_restarted",
                                        str(tmp_path / "checkpoint")).count() for _ in range(2)]
    assert runs == [calls.select("id").distinct().count()] * 2


def test_calls_ingest_of_a_single_file(spark, sf001):
    assert streams.stream_calls_ingest(spark, sf001).count() == read_table(spark, sf001, "calls").select("id").distinct().count()


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_numbers_need_no_shuffle_of_the_rows(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(1000).repartition(3).sortWithinPartitions("id").write.parquet(path)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table of splits were thought to be large
    try:
        numbered = assign_row_ids(spark.read.parquet(path), "row")
        assert "SortMergeJoin" not in plan(numbered)
        assert numbered.agg(F.min("row"), F.max("row"), F.count_distinct("row")).first()[:] == (0, 999, 1000)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
