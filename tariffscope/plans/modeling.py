"""Premium-plan propensity jobs: train, tune, select and evaluate classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffscope.functions.dates import month_of_index
from tariffscope.operators import metrics, splits
from tariffscope.operators import models as ml
from tariffscope.operators.behavior import (
    FEATURES,
    VALUE_COLUMNS,
    block_cohort_usage,
    clean_for_models,
    complete,
    one_per_subscriber,
    with_usage_total,
)
from tariffscope.operators.ordering import running_sums
from tariffscope.operators.segments import segment_profile, usage_segments
from tariffscope.operators.thresholds import choose_threshold
from tariffscope.operators.tuning import best_candidate, cross_validate
from tariffscope.operators.usage_history import HISTORY_FEATURES, MONTH_FEATURES, monthly_activity, with_history
from tariffscope.plans.behavior import clean_split, load_behavior
from tariffscope.session import checkpoint_shared, report_path
from tariffscope.sources.files import write_report
from tariffscope.sources.tables import UsageTables, load_usage_tables

#: Rows in a partition of training rows.
PARTITION_ROWS = 250_000


def materialize(df: DataFrame, partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    The number of partitions follows from the number of rows alone. Rows are dealt by a hash
    of their values and sorted in each partition, so the same rows always lie the same way:
    forests draw their samples by partition, and a model shouldn't depend on the cluster.
    Model fitting runs hundreds of small jobs over the same rows; with the copy each is a
    plain scan that survives the loss of executors.
    """
    partitions = 1 + df.count() // partition_rows
    columns = [F.col(f"`{name}`") for name, kind in df.dtypes if kind not in ("vector", "udt")]
    return checkpoint_shared(df.repartition(partitions, *columns).sortWithinPartitions(*columns))


SCORE_COLUMNS = ["model", "accuracy", "precision", "recall", "f1", "majority_share"]

# Fixed settings of the single-family training jobs.
SINGLE_FAMILY = {
    "decision_tree": ml.ModelSpec("decision_tree", {"maxDepth": 8, "minInstancesPerNode": 2}),
    "random_forest": ml.ModelSpec("random_forest", {"numTrees": 200, "maxDepth": 10}),
    "gradient_boosting": ml.ModelSpec("gradient_boosting", {"maxIter": 100, "stepSize": 0.1,
                                                            "maxDepth": 3}),
    "logistic_regression": ml.ModelSpec("logistic_regression", C=1.0, balanced=True),
    "linear_svm": ml.ModelSpec("linear_svm", C=1.0, balanced=True),
}

# Tuning grids per family for model selection (C for linear families): 32 candidates.
FULL_GRIDS = {
    "decision_tree": {"maxDepth": [4, 6, 8, ml.UNLIMITED_DEPTH], "minInstancesPerNode": [1, 2, 5]},
    "random_forest": {"numTrees": [200, 400], "maxDepth": [10, 20, ml.UNLIMITED_DEPTH]},
    "gradient_boosting": {"maxIter": [100, 200], "stepSize": [0.05, 0.1], "maxDepth": [2, 3]},
    "logistic_regression": {"C": [0.5, 1.0, 2.0]},
    "linear_svm": {"C": [0.5, 1.0, 2.0]},
}


def training_frames(spark: SparkSession, data_dir: str, seed: int = 42):
    """Clean 60/20/20 split with MLlib labels and class weights; train is cached
    because every candidate fit scans it."""
    split = ml.as_training(clean_split(spark, data_dir, seed))
    weights = splits.balanced_weights(split.where(F.col("split") == "train"))
    split = materialize(splits.with_weights(split, weights))
    train = split.where(F.col("split") == "train").persist()
    return split, train


def test_scores(scored: DataFrame) -> DataFrame:
    """Accuracy, positive-class precision/recall/F1 and the majority-class share."""
    card = metrics.model_scorecard(scored, digits=None)
    majority = scored.groupBy("model").agg(
        (F.greatest(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0))
         / F.count(F.lit(1))).alias("majority_share"))
    return card.join(majority, "model").select(*SCORE_COLUMNS)


def fit_family(train: DataFrame, spec: ml.ModelSpec, features=FEATURES, seed: int = 42):
    n_weight = train.count() if spec.family in ml.LINEAR_FAMILIES else None
    return ml.model_pipeline(spec, list(features), n_weight, seed=seed).fit(train)


def train_family(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """Fit one family with its fixed settings on train and score it on test."""
    split, train = training_frames(spark, data_dir)
    spec = SINGLE_FAMILY[family]
    model = fit_family(train, spec)
    return test_scores(ml.score(model, split.where(F.col("split") == "test"), family))


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini decision tree (depth <= 8, >= 2 rows per leaf) scored on test."""
    return train_family(spark, data_dir, "decision_tree")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 200 trees, depth <= 10, scored on test."""
    return train_family(spark, data_dir, "random_forest")


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, step 0.1, depth 3) scored on test."""
    return train_family(spark, data_dir, "gradient_boosting")


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced L2 logistic regression (C = 1) on standardised features."""
    return train_family(spark, data_dir, "logistic_regression")


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced linear SVM (C = 1) on standardised features."""
    return train_family(spark, data_dir, "linear_svm")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature for the three tree families, ranked."""
    _, train = training_frames(spark, data_dir)
    parts = [ml.feature_importances(fit_family(train, SINGLE_FAMILY[f]), FEATURES, f, spark)
             for f in ml.TREE_FAMILIES]
    return reduce(DataFrame.unionByName, parts)


def premium_probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest (100 trees, depth 10) probability of the premium label per test row."""
    split, train = training_frames(spark, data_dir)
    model = fit_family(train, FOREST_FOR_SCORES)
    scored = ml.score(model, split.where(F.col("split") == "test"), "random_forest")
    return scored.select("user_id", F.col("is_ultra").cast("int").alias("is_ultra"),
                         F.col("score").alias("probability"),
                         (F.col("score") > 0.5).cast("int").alias("prediction"))


FOREST_FOR_SCORES = ml.ModelSpec("random_forest", {"numTrees": 100, "maxDepth": 10})


def tune_premium_threshold(spark: SparkSession, data_dir: str, max_drop: float = 0.05) -> DataFrame:
    """Validation scores of each probability threshold, and the test scores of the one that
    finds the most premium subscribers while precision drops by ``max_drop`` at most."""
    split, train = training_frames(spark, data_dir)
    model = fit_family(train, FOREST_FOR_SCORES)
    return choose_threshold(ml.score(model, split.where(F.col("split") != "train"), "random_forest"), max_drop)


def _fold(folds: int, seed: int):
    """A fold that follows from a row's values, so equal rows always share one."""
    values = [F.col(c) + F.lit(0.0) if c in ("minutes", "mb_used") else F.col(c) for c in VALUE_COLUMNS]  # -0.0 is 0.0
    return F.pmod(F.xxhash64(F.lit(seed), *values), F.lit(folds)).cast("int")


def out_of_fold_probabilities(behavior: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Premium probability of every subscriber, by a forest that never saw the subscriber's
    values and label.

    Rows are dealt to ``folds`` by their values. Each fold is scored by a forest of the clean
    rows of the others. ``probability`` is NULL where a feature is missing, or where the other
    folds lack one of the two classes (tiny tables).
    """
    train = materialize(ml.as_training(clean_for_models(behavior).withColumn("fold", _fold(folds, seed)))).persist()
    everyone = one_per_subscriber(behavior).withColumn("fold", F.when(complete(FEATURES), _fold(folds, seed)))
    counts = train.groupBy("fold", "label").count().collect()  # two rows per fold at most
    usable = [k for k in range(folds) if len({r["label"] for r in counts if r["fold"] != k}) == 2]
    forests = ml.side_by_side([lambda k=k: fit_family(train.where(F.col("fold") != k), FOREST_FOR_SCORES, seed=seed) for k in usable])
    columns = ["user_id", F.col("is_ultra").cast("int").alias("is_ultra")]
    parts = [ml.score(forest, ml.as_training(everyone.where(F.col("fold") == k)), "random_forest").select(
        *columns, F.col("score").alias("probability")) for k, forest in zip(usable, forests)]
    rest = everyone.where(~F.coalesce(F.col("fold").isin(usable), F.lit(False)))
    scored = checkpoint_shared(reduce(DataFrame.unionByName, parts, rest.select(*columns, F.lit(None).cast("double").alias("probability"))))
    train.unpersist()
    return scored


def premium_upsell_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber's premium probability; those on the basic plan are ranked as leads,
    the likeliest first (ties: the smaller id)."""
    scored = out_of_fold_probabilities(load_behavior(spark, data_dir))
    lead = F.coalesce(F.col("is_ultra") == 0, F.lit(False)) & F.col("probability").isNotNull()
    ranked = running_sums(scored.where(lead).withColumn("one", F.lit(1)), [F.col("probability").desc(), F.col("user_id")], {"ahead": "one"})
    return ranked.select("user_id", "is_ultra", "probability", (F.col("ahead") + 1).alias("lead_rank")).unionByName(
        scored.where(~lead).withColumn("lead_rank", F.lit(None).cast("long")))


def churn_warnings(tables: UsageTables, seed: int = 42) -> DataFrame:
    """Chance that a subscriber active in one of the last three months isn't in the next.

    A logistic regression learns from all earlier months, whose outcomes were known before the
    first month that it scores. If none of them exists, ``probability`` is NULL; if all had one
    outcome, it is that outcome. Subscribers of the latest month are ranked, the likeliest to
    leave first (ties: the smaller id); their own outcome isn't known yet.
    """
    months = checkpoint_shared(with_history(monthly_activity(tables)))
    last = months.agg(F.max("at")).first()[0]
    past = materialize(ml.as_training(months.where(F.col("at") < F.lit(last) - 2), "churned"))
    scored = ml.as_training(months.where(F.col("at") >= F.lit(last) - 2), "churned")
    outcomes = [r["label"] for r in past.select("label").distinct().collect()]
    if len(outcomes) == 2:
        model = fit_family(past, ml.ModelSpec("logistic_regression", C=1.0), MONTH_FEATURES + HISTORY_FEATURES, seed)
        scored = ml.score(model, scored, "logistic_regression").withColumnRenamed("score", "probability")
    else:
        scored = scored.withColumn("probability", F.lit(outcomes[0] if outcomes else None).cast("double"))
    latest = F.col("at") == F.lit(last)
    scored = checkpoint_shared(scored.select(
        "user_id", month_of_index("at").alias("month"), F.when(~latest, F.col("churned")).alias("churned"), "probability",
        (latest & F.col("probability").isNotNull()).alias("warned")))
    ranked = running_sums(scored.where("warned").withColumn("one", F.lit(1)), [F.col("probability").desc(), F.col("user_id")], {"ahead": "one"})
    columns = ["user_id", "month", "churned", "probability"]
    return ranked.select(*columns, (F.col("ahead") + 1).alias("warning_rank")).unionByName(
        scored.where("not warned").select(*columns, F.lit(None).cast("long").alias("warning_rank")))


def churn_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which subscribers are likely to stop using the service next month."""
    return churn_warnings(load_usage_tables(spark, data_dir))


@dataclass
class SegmentReport:
    """Each subscriber's segment, and what the segments are like."""

    segments: DataFrame
    profile: DataFrame


def segment_report(behavior: DataFrame, folder: str, k: int = 5) -> SegmentReport:
    """Segments by usage with their profiles, written to ``folder`` under their names."""
    everyone = checkpoint_shared(one_per_subscriber(behavior))
    found = write_report({"segments": usage_segments(everyone, k)}, folder)["segments"]
    return SegmentReport(found, **write_report({"profile": segment_profile(found, everyone)}, folder))


def subscriber_segments(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Groups of subscribers with similar usage. The profile of each, with its premium share, is
    written to ``out``, a fresh folder by default."""
    return segment_report(load_behavior(spark, data_dir), out or report_path(spark, "subscriber_segments")).segments


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest grid (200/400 trees x depth 10/20/unlimited) by five-fold
    positive-class F1; the best candidate is refitted on all training rows."""
    _, train = training_frames(spark, data_dir)
    folded = materialize(splits.assign_folds(train, 5)).persist()
    tried = cross_validate(folded, "random_forest", FULL_GRIDS["random_forest"], FEATURES)
    chosen = best_candidate(tried)
    fit_family(train, chosen.spec)
    data = [(t.spec.params["numTrees"], t.spec.params["maxDepth"], t.mean_f1, t is chosen) for t in tried]
    return spark.createDataFrame(data, "num_trees int, max_depth int, mean_f1 double, best boolean")


def _tune(folded: DataFrame, family: str, grid: dict[str, list], folds: int) -> PipelineModel:
    """The candidate of ``grid`` with the best cross-validated F1, fitted on all rows."""
    return fit_family(folded, best_candidate(cross_validate(folded, family, grid, FEATURES, folds)).spec)


@dataclass
class SelectionReport:
    """Model selection results: one row per family, plus the winner's diagnostics."""

    table: DataFrame
    confusion: DataFrame
    importances: DataFrame | None
    predictions: DataFrame


def select_premium_model(spark: SparkSession, data_dir: str, folder: str,
                         grids: dict[str, dict[str, list]] | None = None, folds: int = 5) -> SelectionReport:
    """Tune the families of ``grids`` by cross-validated positive-class F1, pick the best on
    validation F1 (rounded to three places; ties go to the first name), and
    report the winner on test with its confusion matrix and, for tree families,
    its feature importances; prediction counts cover every family on validation.

    ``grids`` are FULL_GRIDS by default; pass smaller ones for a quick trial. All tables are written to ``folder`` under their names."""
    grids = grids or FULL_GRIDS
    split, train = training_frames(spark, data_dir)
    folded = materialize(splits.assign_folds(train, folds)).persist()
    # Forests keep the cores busy, the other families the scheduler, so all are tuned together.
    tuned = ml.side_by_side([lambda f=f, grid=grid: _tune(folded, f, grid, folds) for f, grid in grids.items()], len(grids))
    models = dict(zip(grids, tuned))
    folded.unpersist()
    train.unpersist()
    validation = split.where(F.col("split") == "validation")
    test = split.where(F.col("split") == "test")
    val = reduce(DataFrame.unionByName, [ml.score(m, validation, f).select("model", "label", "prediction")
                                         for f, m in models.items()])
    val = write_report({"validation_predictions": val}, folder)["validation_predictions"]
    card = metrics.model_scorecard(val, digits=None)
    ranked = card.select("model", "f1").collect()
    winner = sorted(ranked, key=lambda r: (-round(r["f1"], 3), r["model"]))[0]["model"]
    test_scored = ml.score(models[winner], test, winner)
    test_card = metrics.model_scorecard(test_scored, digits=None)
    table = (card.select("model", F.col("f1").alias("val_f1"), F.col("accuracy").alias("val_accuracy"))
             .withColumn("selected", F.col("model") == winner)
             .join(test_card.select("model", *[F.col(c).alias(f"test_{c}") for c in
                                               ("accuracy", "precision", "recall", "f1")]),
                   "model", "left"))
    tables = {"table": table, "confusion": metrics.confusion_matrix(test_scored),
              "predictions": metrics.prediction_distribution(val)}
    if winner in ml.TREE_FAMILIES:
        tables["importances"] = ml.feature_importances(models[winner], FEATURES, winner, spark)
    return SelectionReport(**{"importances": None, **write_report(tables, folder)})


def premium_plan_selection(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per family: validation F1 and accuracy, the selected family, and its test scores.
    The winner's diagnostics are written to ``out``, a fresh folder by default."""
    return select_premium_model(spark, data_dir, out or report_path(spark, "premium_selection")).table


NOTEBOOK_MODELS = {
    "decision_tree": ml.ModelSpec("decision_tree", {"maxDepth": 5, "minInstancesPerNode": 2}),
    "random_forest": ml.ModelSpec("random_forest", {"numTrees": 50, "maxDepth": 10}),
    "gradient_boosting": ml.ModelSpec("gradient_boosting", {"maxIter": 100, "stepSize": 0.1,
                                                            "maxDepth": 3}),
    "logistic_regression": ml.ModelSpec("logistic_regression", C=10.0),
    "linear_svm": ml.ModelSpec("linear_svm", C=1.0, balanced=True),
}


@dataclass
class NotebookModels:
    table: DataFrame
    block_usage: DataFrame
    predictions: DataFrame


def premium_classifier_notebook(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validation and test scores of the five fixed notebook models; block usage and
    prediction counts are written beside them to ``out``, a fresh folder by default."""
    return notebook_models(spark, data_dir, out or report_path(spark, "premium_notebook")).table


def notebook_models(spark: SparkSession, data_dir: str, folder: str) -> NotebookModels:
    """Random 80/10/10 split, features standardised with training mean and
    population deviation, five fixed models scored on validation and test; with
    mean usage per block of 100 row ids and prediction counts per model. All are written
    to ``folder`` under their names."""
    behavior = load_behavior(spark, data_dir)
    clean = clean_for_models(behavior)
    split = splits.assign_splits(clean, splits.EIGHTY_TEN_TEN, label=None)
    z = splits.standardize(split, split.where(F.col("split") == "train"))
    zf = [f"z_{c}" for c in FEATURES]
    data = ml.as_training(z)
    weights = splits.balanced_weights(data.where(F.col("split") == "train"))
    data = materialize(splits.with_weights(data, weights))
    train = data.where(F.col("split") == "train").persist()
    n = train.count()
    scored = []
    for family, spec in NOTEBOOK_MODELS.items():
        model = ml.model_pipeline(spec, zf, n, scale=False).fit(train)
        for part in ("validation", "test"):
            s = ml.score(model, data.where(F.col("split") == part), family)
            scored.append(s.select("model", "label", "prediction", F.lit(part).alias("part")))
    train.unpersist()
    allscored = write_report({"scored": reduce(DataFrame.unionByName, scored)}, folder)["scored"]
    cards = {p: metrics.model_scorecard(allscored.where(F.col("part") == p), digits=None)
             for p in ("validation", "test")}
    names = ("accuracy", "precision", "recall", "f1")
    table = (cards["validation"].select("model", *[F.col(c).alias(f"val_{c}") for c in names])
             .join(cards["test"].select("model", *[F.col(c).alias(f"test_{c}") for c in names]),
                   "model"))
    return NotebookModels(**write_report({
        "table": table, "block_usage": block_cohort_usage(behavior),
        "predictions": metrics.prediction_distribution(allscored.where(F.col("part") == "test"))}, folder))


BASELINE_FEATURES = ["minutes", "messages", "mb_used", "usage_total"]
BASELINE_MODELS = {
    "decision_tree": ml.ModelSpec("decision_tree", {"maxDepth": 5}),
    "random_forest": ml.ModelSpec("random_forest", {"numTrees": 100, "maxDepth": 10}),
    "logistic_regression": ml.ModelSpec("logistic_regression", C=1.0),
}


def baseline_frames(spark: SparkSession, data_dir: str):
    """Prepared rows, stratified 80/20, standardised with train statistics."""
    clean = clean_for_models(load_behavior(spark, data_dir),
                             required=["minutes", "messages", "mb_used", "is_ultra"])
    data = splits.assign_splits(with_usage_total(clean), splits.EIGHTY_TWENTY)
    z = splits.standardize(data, data.where(F.col("split") == "train"), BASELINE_FEATURES)
    return materialize(ml.as_training(z))


def baseline_scores(spark: SparkSession, data_dir: str, data: DataFrame | None = None):
    """Test-part scored rows of the three baseline models, and the fitted models."""
    data = baseline_frames(spark, data_dir) if data is None else data
    train = data.where(F.col("split") == "train").persist()
    n = train.count()
    zf = [f"z_{c}" for c in BASELINE_FEATURES]
    parts, models = [], {}
    for family, spec in BASELINE_MODELS.items():
        models[family] = ml.model_pipeline(spec, zf, n, scale=False).fit(train)
        parts.append(ml.score(models[family], data.where(F.col("split") == "test"), family))
    train.unpersist()
    return reduce(DataFrame.unionByName, parts), models


@dataclass
class BaselineReport:
    table: DataFrame
    forest_roc: DataFrame
    forest_confusion: DataFrame
    forest_top_features: DataFrame


def baseline_report(spark: SparkSession, data_dir: str, folder: str) -> BaselineReport:
    """Baseline tree, forest and logistic models with the forest's ROC curve,
    confusion matrix and five most important features, written to ``folder``."""
    data = baseline_frames(spark, data_dir)
    scored, models = baseline_scores(spark, data_dir, data)
    scored = materialize(scored)
    card = metrics.model_scorecard(scored, digits=None).select("model", "accuracy", "f1")
    aucs = reduce(DataFrame.unionByName, [
        metrics.roc_auc(scored.where(F.col("model") == f)).select(F.lit(f).alias("model"), "auc")
        for f in BASELINE_MODELS])
    forest = scored.where(F.col("model") == "random_forest")
    # Importances of the standardised columns, reported under the feature names.
    importances = ml.feature_importances(models["random_forest"], BASELINE_FEATURES,
                                         "random_forest", spark)
    return BaselineReport(**write_report({
        "table": card.join(aucs, "model", "left"), "forest_roc": metrics.roc_curve(forest),
        "forest_confusion": metrics.confusion_matrix(forest),
        "forest_top_features": ml.top_features(importances, 5)}, folder))


def baseline_premium_models(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Baseline tree, forest and logistic models: test accuracy, F1 and ROC area. The
    forest's diagnostics are written to ``out``, a fresh folder by default."""
    return baseline_report(spark, data_dir, out or report_path(spark, "baseline_models")).table
