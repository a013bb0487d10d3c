"""Classifier evaluation over scored rows.

A scored frame has an integer ``label`` (0/1), an integer ``prediction`` and,
for ranking metrics, a double ``score``; ``model`` names the classifier when
several are compared. Counts come from conditional aggregates in one pass, and
0/0 ratios are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.billing import round_half_even
from tariffscope.session import checkpoint_shared


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; 0/0 is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _cells(label: str, prediction: str):
    y, p = F.col(label), F.col(prediction)
    return [F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp")]


def _scores(prefix: str = "") -> list[Column]:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return [
        ratio(tp + tn, tp + tn + fp + fn).alias(f"{prefix}accuracy"),
        precision.alias(f"{prefix}precision"),
        recall.alias(f"{prefix}recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias(f"{prefix}f1"),
    ]


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts of (actual, predicted) over {0,1} x {0,1}, all four cells present."""
    counts = scored.agg(*_cells(label, prediction))
    return counts.select(F.explode(F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("rows")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("rows")),
    )).alias("c")).select("c.*")


def classification_report(scored: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro and weighted means."""
    c = scored.agg(*_cells(label, prediction))
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1, f1_1 = ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(2 * tp, 2 * tp + fp + fn)
    p0, r0, f1_0 = ratio(tn, tn + fn), ratio(tn, tn + fp), ratio(2 * tn, 2 * tn + fn + fp)
    s0, s1 = tn + fp, tp + fn
    w0, w1 = ratio(s0, n), ratio(s1, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.alias("f1"), s.cast("bigint").alias("support"))

    return c.select(F.explode(F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), ratio(tp + tn, n), n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f1_0 * w0 + f1_1 * w1, n),
    )).alias("r")).select("r.*")


def model_scorecard(scored: DataFrame, model: str = "model", label: str = "label",
                    prediction: str = "prediction", digits: int | None = 3) -> DataFrame:
    """Per model: rows, accuracy and positive-class precision, recall and F1."""
    agg = scored.groupBy(model).agg(F.count(F.lit(1)).alias("rows"), *_cells(label, prediction))
    out = agg.select(model, "rows", *_scores())
    if digits is not None:
        out = out.select(model, "rows", *[round_half_even(c, digits).alias(c)
                                          for c in ("accuracy", "precision", "recall", "f1")])
    return out


def rank_models(scorecard: DataFrame, metric: str = "f1", model: str = "model") -> DataFrame:
    """Rank models by ``metric`` descending, then name; ``best`` marks rank 1.

    The input holds one row per model, so a single ordered window is cheap.
    """
    w = Window.orderBy(F.col(metric).desc(), F.col(model).asc())
    return scorecard.select(model, metric, F.row_number().over(w).cast("int").alias("rank")) \
        .withColumn("best", F.col("rank") == 1)


def prediction_distribution(scored: DataFrame, model: str = "model",
                            prediction: str = "prediction") -> DataFrame:
    """Rows per (model, predicted class), classes 0 and 1 always present."""
    agg = scored.groupBy(model).agg(F.count_if(F.col(prediction) == 0).alias("n0"),
                                    F.count_if(F.col(prediction) == 1).alias("n1"))
    return agg.select(model, F.explode(F.array(
        F.struct(F.lit(0).alias("prediction"), F.col("n0").alias("rows")),
        F.struct(F.lit(1).alias("prediction"), F.col("n1").alias("rows")))).alias("p")).select(model, "p.*")


def score_ranges(per_score: DataFrame, buckets: int | None = None) -> DataFrame:
    """Add ``_b``, a range of scores ``s`` (highest in range 0) with about equally many rows
    each, however the scores are spread. The ranges come from a sample, so they are stored
    once, in the shared checkpoint folder."""
    by = [F.col("s").desc()] if buckets is None else [buckets, F.col("s").desc()]
    return checkpoint_shared(per_score.repartitionByRange(*by).withColumn("_b", F.spark_partition_id()))


def _score_steps(scored: DataFrame, score: str, label: str, buckets: int | None) -> DataFrame:
    """One row per distinct score ``s``, descending: ``step`` (0-based rank), its
    positives and negatives, running totals at or above it, and global totals.

    Distinct scores are dealt to ranges. Range totals are prefix-summed in a table of one
    row per range, and running sums are taken within ranges.
    """
    per_score = scored.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    per_score = per_score.where(F.col("s").isNotNull())
    tagged = score_ranges(per_score, buckets)
    bounds = tagged.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    sums = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("bs"), F.sum("pos").alias("bp"),
                                    F.sum("neg").alias("bn"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_b", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"o{c}")
                                  for c in ("bs", "bp", "bn")])
    within = Window.partitionBy("_b").orderBy(F.col("s").desc())
    return (tagged.join(offsets, "_b").select(
        "s", "pos", "neg",
        (F.col("obs") + F.row_number().over(within) - 1).alias("step"),
        (F.col("obp") + F.sum("pos").over(within)).alias("cum_pos"),
        (F.col("obn") + F.sum("neg").over(within)).alias("cum_neg"),
        bounds.select("P").scalar().alias("P"), bounds.select("N").scalar().alias("N")))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label",
              buckets: int | None = None) -> DataFrame:
    """ROC points: a (0, 0) start, then one point per distinct score, descending,
    with the true and false positive rates of predicting 1 at or above it."""
    steps = _score_steps(scored, score, label, buckets)
    points = steps.select(
        (F.col("step") + 1).cast("bigint").alias("point"), F.col("s").cast("double").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("tpr"))
    start = scored.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(0).cast("bigint").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return start.unionByName(points)


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label",
            buckets: int | None = None) -> DataFrame:
    """Trapezoid area under the ROC curve: the share of (positive, negative) pairs
    ordered correctly, ties counting one half. NULL without both classes."""
    steps = _score_steps(scored, score, label, buckets)
    above = F.col("cum_pos") - F.col("pos")
    area = F.sum(F.col("neg").cast("double") * (above + F.col("pos") / 2.0))
    return steps.agg(area.alias("a"), F.first("P").alias("P"), F.first("N").alias("N")).select(
        F.try_divide(F.col("a"), (F.col("P") * F.col("N")).cast("double")).alias("auc"))
