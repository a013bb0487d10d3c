"""Evaluation metrics on hand-made scored rows."""

import pytest

from tariffscope.operators import metrics


def _scored(spark, tn, fp, fn, tp):
    rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return spark.createDataFrame(rows, "label int, prediction int")


def test_published_confusion_matrix_scores(spark):
    scored = _scored(spark, 404, 42, 86, 111)
    report = {r["label"]: r for r in metrics.classification_report(scored).collect()}
    assert report["accuracy"]["f1"] == pytest.approx(0.8009, abs=1e-4)
    assert report["1"]["precision"] == pytest.approx(0.7255, abs=1e-4)
    assert report["1"]["recall"] == pytest.approx(0.5635, abs=1e-4)
    assert report["1"]["f1"] == pytest.approx(0.6343, abs=1e-4)
    assert report["weighted avg"]["support"] == 643
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in metrics.confusion_matrix(scored).collect()}
    assert cells == {(0, 0): 404, (0, 1): 42, (1, 0): 86, (1, 1): 111}


def test_no_positive_predictions_score_zero(spark):
    scored = _scored(spark, 5, 0, 3, 0).selectExpr("'m' AS model", "*")
    card = metrics.model_scorecard(scored).first()
    assert card["precision"] == 0.0 and card["f1"] == 0.0 and card["recall"] == 0.0
    dist = {r["prediction"]: r["rows"] for r in metrics.prediction_distribution(scored).collect()}
    assert dist == {0: 8, 1: 0}


def test_rank_ties_go_to_first_name(spark):
    card = spark.createDataFrame([("b", 0.5), ("a", 0.5), ("c", 0.7)], "model string, f1 double")
    ranks = {r["model"]: (r["rank"], r["best"]) for r in metrics.rank_models(card).collect()}
    assert ranks == {"c": (1, True), "a": (2, False), "b": (3, False)}


def test_roc_auc_example_and_curve(spark):
    scored = spark.createDataFrame([(0, 0.2), (1, 0.5), (0, 0.5), (1, 0.9)], "label int, score double")
    assert metrics.roc_auc(scored).first()["auc"] == pytest.approx(0.875)
    curve = metrics.roc_curve(scored).orderBy("point").collect()
    assert [(r["fpr"], r["tpr"]) for r in curve] == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    assert curve[0]["threshold"] is None and [r["threshold"] for r in curve[1:]] == [0.9, 0.5, 0.2]


def test_roc_many_buckets_matches_pair_count(spark):
    import random
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 40))) for _ in range(400)]
    scored = spark.createDataFrame(rows, "label int, score double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    pairs = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    for buckets in (1, 7, 1024):
        assert metrics.roc_auc(scored, buckets=buckets).first()["auc"] == pytest.approx(
            pairs / (len(pos) * len(neg)))
