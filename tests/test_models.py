"""Model jobs respect their laws on the regular tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tariffscope.operators.behavior import BEHAVIOR_TYPES
from tariffscope.operators.thresholds import THRESHOLDS, choose_threshold
from tariffscope.plans import modeling


@pytest.fixture(scope="module")
def tree_scores(spark, sf001):
    return {f: getattr(modeling, f"train_{f}")(spark, sf001).first()
            for f in ("decision_tree", "random_forest", "logistic_regression")}


def test_scores_in_range_and_trees_beat_majority(tree_scores):
    for row in tree_scores.values():
        for c in ("accuracy", "precision", "recall", "f1", "majority_share"):
            assert 0.0 <= row[c] <= 1.0
    assert tree_scores["decision_tree"]["accuracy"] >= tree_scores["decision_tree"]["majority_share"] - 0.02
    assert tree_scores["random_forest"]["accuracy"] >= tree_scores["random_forest"]["majority_share"]
    assert tree_scores["random_forest"]["f1"] > 0
    assert tree_scores["logistic_regression"]["recall"] >= 0.5


def test_importances_sum_to_one(spark, sf001):
    imp = modeling.feature_importances(spark, sf001)
    sums = imp.groupBy("model").agg(F.sum("importance").alias("s")).collect()
    assert len(sums) == 3 and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
    assert sorted(r["rank"] for r in imp.where(F.col("model") == "random_forest").collect()) == [1, 2, 3, 4]


def test_forest_probabilities_rank_well(spark, sf001):
    from tariffscope.operators.metrics import roc_auc
    scores = modeling.premium_probability_scores(spark, sf001)
    auc = roc_auc(scores.select(F.col("is_ultra").alias("label"), F.col("probability").alias("score")))
    assert auc.first()["auc"] > 0.6


def test_baseline_models(spark, sf001):
    rows = {r["model"]: r for r in modeling.baseline_premium_models(spark, sf001).collect()}
    assert set(rows) == {"decision_tree", "random_forest", "logistic_regression"}
    assert rows["random_forest"]["auc"] > 0.5


def test_leads_are_scored_by_models_that_never_saw_them(spark):
    # Made-up subscribers: every label is noise, except that equal rows share theirs.
    rng = np.random.default_rng(2)
    made = [(i, int(c), float(m), 1, 1.0, int(y)) for i, (c, m, y) in enumerate(zip(rng.integers(0, 9, 150), rng.integers(0, 50, 150), rng.integers(0, 2, 150)))]
    made = [(i + 150 * k, *r) for k in range(3) for i, *r in made] + [(900, 1, None, 1, 1.0, 0), (0, *made[0][1:])]
    behavior = spark.createDataFrame(made, ", ".join(f"{c} {t}" for c, t in BEHAVIOR_TYPES.items()))
    scored = {r["user_id"]: r for r in modeling.out_of_fold_probabilities(behavior, folds=3).collect()}
    assert len(scored) == 451 and scored[900]["probability"] is None
    wins = [(scored[i]["probability"] > 0.5) == scored[i]["is_ultra"] for i in range(150)]
    assert sum(wins) < 100  # a model that had seen the rows would get nearly all right
    assert all(scored[i]["probability"] == scored[i + 150]["probability"] for i in range(150))


def test_leads_are_ranked(spark, sf001):
    found = modeling.premium_upsell_leads(spark, sf001).collect()
    leads = [r for r in found if r["is_ultra"] == 0 and r["probability"] is not None]
    expected = sorted(leads, key=lambda r: (-r["probability"], r["user_id"]))
    assert [r["lead_rank"] for r in expected] == list(range(1, len(leads) + 1))
    assert sum(r["lead_rank"] is not None for r in found) == len(leads) and len({r["user_id"] for r in found}) == len(found)


def test_threshold_choice_matches_counting(spark):
    rng = np.random.default_rng(1)
    made = [(part, float(s), int(rng.random() < s)) for part in ("validation", "test") for s in [*rng.random(300).round(2), 0.5, 0.55]]
    found = {r["threshold"]: r for r in choose_threshold(spark.createDataFrame(made, "split string, score double, label int"), 0.1).collect()}

    def scores(part, t):
        tp, fp, p = (sum(ok(s, y) for g, s, y in made if g == part) for ok in (
            lambda s, y: s > t and y, lambda s, y: s > t and not y, lambda s, y: y))
        return (tp / (tp + fp) if tp + fp else 0.0, tp / p, 2 * tp / (p + tp + fp))

    for t in THRESHOLDS:
        assert tuple(found[t])[1:4] == pytest.approx(scores("validation", t))
    allowed = [t for t in THRESHOLDS if scores("validation", t)[0] >= scores("validation", 0.5)[0] - 0.1]
    best = max(allowed, key=lambda t: (scores("validation", t)[1], scores("validation", t)[0], t))
    assert [t for t in THRESHOLDS if found[t]["selected"]] == [best]
    assert tuple(found[best])[5:] == pytest.approx(scores("test", best))
    assert all(found[t]["test_f1"] is None for t in THRESHOLDS if t != best)
