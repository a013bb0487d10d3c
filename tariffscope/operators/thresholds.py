"""Choosing the probability above which a subscriber counts as premium."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.operators.metrics import ratio

#: 0.05, 0.10, ..., 0.95
THRESHOLDS = tuple(round(i / 20, 2) for i in range(1, 20))


def threshold_scores(scored: DataFrame, by: str, thresholds=THRESHOLDS) -> DataFrame:
    """Positive-class precision, recall and F1 per value of ``by`` and threshold, for rows with
    a ``score`` and a ``label``; a row is positive when its score exceeds the threshold.

    One pass over the rows counts labels by the number of thresholds that a score exceeds.
    Every threshold's scores follow from those counts. 0/0 counts as 0.
    """
    steps = F.array(*[F.lit(float(t)) for t in sorted(thresholds)])
    passed = F.size(F.filter(steps, lambda t: F.col("score") > t))
    counts = scored.groupBy(by, passed.alias("passed")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    each = counts.select("*", F.posexplode(steps).alias("step", "threshold"))
    above = F.col("passed") > F.col("step")
    cells = each.groupBy(by, "threshold").agg(F.sum("pos").alias("p"), F.coalesce(F.sum(F.when(above, F.col("pos"))), F.lit(0)).alias("tp"),
                                              F.coalesce(F.sum(F.when(above, F.col("neg"))), F.lit(0)).alias("fp"))
    tp, fp, p = (F.col(c) for c in ("tp", "fp", "p"))
    return cells.select(by, "threshold", ratio(tp, tp + fp).alias("precision"), ratio(tp, p).alias("recall"),
                        ratio(2 * tp, p + tp + fp).alias("f1"))


def choose_threshold(scored: DataFrame, max_drop: float = 0.05, usual: float = 0.5, thresholds=THRESHOLDS) -> DataFrame:
    """Scores of all thresholds on the ``validation`` rows of ``split``; the selected one also
    has those on the ``test`` rows, which play no part in the choice.

    Selected is the highest recall among thresholds whose precision is at least that at
    ``usual`` minus ``max_drop``. Ties go to the higher precision, then the higher threshold.
    """
    scores = threshold_scores(scored, "split", thresholds)

    def of(split: str, metric: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("split") == split, F.col(metric))), F.lit(0.0))

    table = scores.groupBy("threshold").agg(*[of(split, m).alias(f"{short}_{m}") for split, short in (("validation", "val"), ("test", "test"))
                                              for m in ("precision", "recall", "f1")])
    # One row per threshold is left.
    floor = F.max(F.when(F.col("threshold") == usual, F.col("val_precision"))).over(Window.partitionBy()) - max_drop
    allowed = table.withColumn("allowed", F.col("val_precision") >= floor)
    best = Window.orderBy(F.col("allowed").desc(), F.col("val_recall").desc(), F.col("val_precision").desc(), F.col("threshold").desc())
    chosen = allowed.withColumn("selected", F.row_number().over(best) == 1)
    return chosen.select("threshold", "val_precision", "val_recall", "val_f1", "selected",
                         *[F.when(F.col("selected"), F.col(f"test_{m}")).alias(f"test_{m}") for m in ("precision", "recall", "f1")])
