"""Reading and writing: CSV by header, catalog appends, JDBC, first available source."""

import uuid

import pytest

from tariffscope.operators.behavior import BEHAVIOR_TYPES, conform_behavior
from tariffscope.plans import io
from tariffscope.sources import catalog
from tariffscope.sources.first_available import catalog_source, file_source, load_first_available


def test_csv_binds_by_header_name(spark, tmp_path):
    path = tmp_path / "calls.csv"
    # Made-up call records; columns deliberately out of order, with blanks and junk.
    path.write_text("duration,call_date,user_id,id\n1.5,2018-01-02,7,a\nNaN,,8,b\nx,  ,9,\n")
    df = io.read_usage_exports(spark, {"calls": str(path)})["calls"]
    assert df.columns == ["id", "user_id", "call_date", "duration"]
    assert [tuple(r) for r in df.orderBy("user_id").collect()] == [
        ("a", 7, "2018-01-02", 1.5), ("b", 8, None, None), (None, 9, "  ", None)]


def test_catalog_create_and_append_twice(spark, sf001):
    name = catalog.create_table(spark, "tariffscope_test", "behavior_twice", BEHAVIOR_TYPES)
    assert spark.table(name).count() == 0
    rows = io.read_table(spark, sf001, "users_behavior")
    catalog.append_rows(rows, name)
    catalog.append_rows(rows, name)
    assert spark.table(name).count() == 2 * rows.count()
    assert spark.table(name).exceptAll(rows.unionAll(rows)).count() == 0


def test_behavior_export_numbering(spark, sf001, tmp_path):
    src = io.read_table(spark, sf001, "users_behavior").orderBy("user_id")
    path = str(tmp_path / "behavior")
    src.drop("user_id").coalesce(1).write.option("header", True).csv(path)
    loaded = io.load_behavior_export(spark, path, "tariffscope_test", "behavior_loaded")
    got = loaded.orderBy("user_id").collect()
    assert [r["user_id"] for r in got] == list(range(src.count()))
    assert loaded.dtypes == [(c, t) for c, t in BEHAVIOR_TYPES.items()]


def test_normalize_aliases(spark, sf001):
    raw = io.read_table(spark, sf001, "users_behavior").withColumnsRenamed({"mb_used": "mb", "is_ultra": "ultra"})
    out = conform_behavior(raw)
    assert out.columns == list(BEHAVIOR_TYPES) and out.count() == raw.count()
    with pytest.raises(KeyError) as err:
        conform_behavior(raw.drop("ultra", "messages"))
    assert "is_ultra" in str(err.value) and "messages" in str(err.value)


def test_first_available_prefers_catalog(spark, sf001):
    spark.sql("CREATE DATABASE IF NOT EXISTS tariffscope_test")
    catalog.replace_table(io.read_table(spark, sf001, "plans"), "tariffscope_test.plans")
    kind, df = load_first_available("plans", [catalog_source(spark, "tariffscope_test.plans"),
                                              file_source(spark, f"{sf001}/plans.parquet")])
    assert kind == "catalog" and df.count() == 2
    kind, _ = load_first_available("x", [catalog_source(spark, "tariffscope_test.absent"),
                                         file_source(spark, f"{sf001}/plans.parquet")])
    assert kind == "parquet"
    with pytest.raises(FileNotFoundError):
        load_first_available("y", [file_source(spark, f"{sf001}/absent.parquet")])
