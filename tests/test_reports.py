"""Report jobs write every table that goes with their result, and each can be read back."""

import math

import pytest
from pyspark.sql import functions as F

from tariffscope.operators import metrics
from tariffscope.operators.hypothesis import plan_revenue_test, region_revenue_test
from tariffscope.plans import behavior, billing, io, modeling


@pytest.mark.parametrize("job, tables", [
    (billing.plan_profitability_report, ["bills", "summary", "plan_test", "region_test", "histogram", "density"]),
    (billing.profitability_notebook, ["bills", "usage_by_month", "plan_test", "region_test", "trend"]),
    (io.sql_usage_analysis, ["billed", "shapes", "summary", "box", "region_test"]),
    (behavior.churn_retention_report, ["rates", "verdict"]),
    (behavior.prepare_ml_data, ["ml_splits", "ml_clean", "class_balance", "split_sizes"]),
    (modeling.baseline_premium_models, ["table", "forest_roc", "forest_confusion", "forest_top_features"]),
    (modeling.premium_classifier_notebook, ["table", "block_usage", "predictions"]),
])
def test_report_tables_are_stored(spark, data_root, tmp_path, job, tables):
    result = job(spark, f"{data_root}/sf0.001", str(tmp_path / "report"))
    assert result.count() > 0
    for name in tables:
        assert spark.read.parquet(str(tmp_path / "report" / name)).count() > 0, name


def test_revenue_tests_choose_groups_by_whole_name_and_city(spark):
    # Made-up bills: a plan with a trailing space belongs to neither plan.
    bills = spark.createDataFrame(
        [("surf", "New York-Newark, NY-NJ-PA MSA", 10.0), ("Surf", None, 12.0), ("surf ", "", 900.0),
         ("ULTIMATE", "Boston, MA MSA", 70.0), ("ultimate", "new york-newark, ny-nj-pa msa", 74.0), (None, None, 5.0)],
        "plan string, city string, monthly_revenue double")
    by_plan = plan_revenue_test(bills).first()
    assert (by_plan["n_a"], by_plan["n_b"], by_plan["mean_a"], by_plan["mean_b"]) == (2, 2, 72.0, 11.0)
    by_region = region_revenue_test(bills).first()
    assert (by_region["n_a"], by_region["n_b"]) == (2, 4)


def test_one_extreme_score_does_not_crowd_a_range(spark):
    scores = spark.range(20_000).select((F.col("id") / 20_000).alias("s")).unionByName(
        spark.createDataFrame([(1e12,)], "s double"))
    ranges = metrics.score_ranges(scores, 16).groupBy("_b").agg(F.count("*").alias("n"), F.min("s").alias("lo"), F.max("s").alias("hi"))
    rows = ranges.orderBy("_b").collect()
    assert max(r["n"] for r in rows) < 20_001 / 5
    assert all(upper["lo"] > lower["hi"] for upper, lower in zip(rows, rows[1:]))


def test_model_selection_tries_all_candidates_by_default(spark, data_root, tmp_path, monkeypatch):
    tried = {}

    def tune(train, family, grid, folds):
        tried[family] = (grid, folds)
        return modeling.fit_family(train, modeling.ml.ModelSpec("decision_tree", {"maxDepth": 2}))

    monkeypatch.setattr(modeling, "_tune", tune)
    assert modeling.premium_plan_selection(spark, f"{data_root}/sf0.001", str(tmp_path / "selection")).count() == 5
    assert tried == {family: (grid, 5) for family, grid in modeling.FULL_GRIDS.items()}
    assert sum(math.prod(map(len, grid.values())) for grid, _ in tried.values()) == 32


def test_model_selection_stores_the_winners_diagnostics(spark, data_root, tmp_path):
    grids = {"decision_tree": {"maxDepth": [3, 5]}, "random_forest": {"numTrees": [5]}, "logistic_regression": {"C": [0.5, 2.0]}}
    report = modeling.select_premium_model(spark, f"{data_root}/sf0.001", str(tmp_path / "selection"), grids, folds=2)
    rows = report.table.collect()
    assert len(rows) == 3 and sum(r["selected"] for r in rows) == 1
    winner = next(r for r in rows if r["selected"])
    assert round(winner["val_f1"], 3) == max(round(r["val_f1"], 3) for r in rows)
    assert all((r["test_f1"] is not None) == r["selected"] for r in rows)
    assert report.confusion.count() == 4 and report.predictions.count() == 6
