"""Exact, repeatable splits, folds, scaling and weights (made-up snapshot rows)."""

from pyspark.sql import functions as F

from tariffscope.operators import splits
from tariffscope.operators.ordering import assign_row_ids
from tariffscope.plans.behavior import clean_split, prepared_ml_data

BEHAVIOR = "user_id long, calls long, minutes double, messages long, mb_used double, is_ultra int"


def _rows(spark, negatives=70, positives=30):
    data = [(i, i, float(i) * 1.5, i % 7, float(i) * 10.0, 0) for i in range(negatives)]
    data += [(1000 + i, i, float(i) * 2.5, i % 5, float(i) * 20.0, 1) for i in range(positives)]
    return spark.createDataFrame(data, BEHAVIOR)


def _sizes(df, col="split"):
    return {(r[0], r[1]): r[2] for r in df.groupBy(col, "is_ultra").count().collect()}


def test_sixty_twenty_twenty_example(spark):
    s = _sizes(splits.assign_splits(_rows(spark)))
    assert s == {("train", 0): 42, ("validation", 0): 14, ("test", 0): 14,
                 ("train", 1): 18, ("validation", 1): 6, ("test", 1): 6}


def test_split_ignores_partitioning_and_repeats_for_a_seed(spark):
    rows = _rows(spark, 333, 121)
    a = splits.assign_splits(rows.repartition(7), buckets=16)
    b = splits.assign_splits(rows.repartition(2), buckets=16)
    c = splits.assign_splits(rows.coalesce(1), buckets=1024)
    assert a.exceptAll(b).count() == 0 and a.exceptAll(c).count() == 0
    d = splits.assign_splits(rows, seed=7)
    assert d.exceptAll(a).count() > 0


def test_unstratified_eighty_ten_ten(spark):
    s = splits.assign_splits(_rows(spark, 500, 0), splits.EIGHTY_TEN_TEN, label=None)
    counts = {r[0]: r[1] for r in s.groupBy("split").count().collect()}
    assert counts == {"train": 400, "validation": 50, "test": 50}


def test_folds_balanced_within_class(spark):
    folds = splits.assign_folds(_rows(spark, 53, 22), 5)
    per = {}
    for r in folds.groupBy("is_ultra", "fold").count().collect():
        per.setdefault(r[0], []).append(r[2])
    for sizes in per.values():
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_standardize_and_weights_examples(spark):
    df = spark.createDataFrame([(1.0, 0), (3.0, 0), (5.0, 1)], "minutes double, is_ultra int")
    train = df.where(F.col("minutes") < 4)
    z = [r[0] for r in splits.standardize(df, train, ["minutes"]).select("z_minutes").collect()]
    assert z[:2] == [-1.0, 1.0]
    w = spark.createDataFrame([(0,)] * 75 + [(1,)] * 25, "is_ultra int")
    weights = {r["is_ultra"]: r["weight"] for r in splits.balanced_weights(w).collect()}
    assert abs(weights[0] - 2 / 3) < 1e-12 and weights[1] == 2.0


def test_clean_split_on_real_rows(spark, sf001):
    s = clean_split(spark, sf001)
    n = s.count()
    counts = {r[0]: r[1] for r in s.groupBy("split").count().collect()}
    assert sum(counts.values()) == n and abs(counts["validation"] - counts["test"]) <= 2
    assert s.where(F.col("minutes").isNull() | F.isnan("minutes")).count() == 0
    prepared = prepared_ml_data(spark, sf001)
    assert prepared.columns == ["calls", "minutes", "messages", "mb_used", "usage_total", "is_ultra", "split"]


def test_row_ids_follow_file_order(spark, tmp_path):
    path = str(tmp_path / "rows.csv")
    with open(path, "w") as f:
        f.write("v\n" + "\n".join(str(1000 - i) for i in range(500)) + "\n")
    # A tiny split size forces several read partitions over one file.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        numbered = assign_row_ids(spark.read.option("header", True).csv(path), "rid")
        got = [(r["rid"], int(r["v"])) for r in numbered.orderBy("rid").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, 1000 - i) for i in range(500)]
