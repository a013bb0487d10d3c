"""Groups of subscribers with similar usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.operators.behavior import FEATURES, complete
from tariffscope.operators.models import side_by_side
from tariffscope.operators.splits import standardize
from tariffscope.session import checkpoint_shared


def usage_segments(everyone: DataFrame, k: int = 5, starts: int = 12, seed: int = 42) -> DataFrame:
    """``segment`` 1 to ``k`` of each subscriber of ``everyone`` (one row each), by k-means over
    standardised usage; NULL where a feature is missing.

    Clustering ends in a local best, so the closest fit of several ``starts`` is kept. Equal
    usage is one weighted point and always shares a segment; with ``k`` distinct usages or
    fewer, each is a segment. Segments are numbered by their mean data volume, lowest first.
    """
    known = everyone.where(complete(FEATURES)).select("user_id", *[(F.col(c).cast("double") + F.lit(0.0)).alias(c) for c in FEATURES])
    scaled = [f"z_{c}" for c in FEATURES]
    points = standardize(known, known).groupBy(*FEATURES, *scaled).agg(F.count(F.lit(1)).cast("double").alias("subscribers"))
    points = checkpoint_shared(VectorAssembler(inputCols=scaled, outputCol="features").transform(points))
    if points.count() <= k:
        grouped = points.withColumn("cluster", F.xxhash64(*FEATURES))
    else:
        points.persist()
        fits = side_by_side([lambda s=s: KMeans(k=k, seed=seed + s, weightCol="subscribers", maxIter=200, tol=1e-6).fit(points)
                             for s in range(starts)])
        points.unpersist()
        best = min(fits, key=lambda model: model.summary.trainingCost)
        grouped = best.transform(points).withColumnRenamed("prediction", "cluster")
    volumes = grouped.groupBy("cluster").agg((F.sum(F.col("mb_used") * F.col("subscribers")) / F.sum("subscribers")).alias("volume"))
    # One row per segment is left to number.
    numbers = volumes.select("cluster", F.row_number().over(Window.orderBy("volume", "cluster")).alias("segment"))
    named = known.join(grouped.join(numbers, "cluster").select(*FEATURES, "segment"), FEATURES).select("user_id", "segment")
    return named.unionByName(everyone.where(~complete(FEATURES)).select("user_id", F.lit(None).cast("int").alias("segment")))


def segment_profile(segments: DataFrame, everyone: DataFrame) -> DataFrame:
    """Per segment: its subscribers, their mean usage, and the share with the premium plan."""
    return segments.where("segment is not null").join(everyone, "user_id").groupBy("segment").agg(
        F.count(F.lit(1)).alias("subscribers"), *[F.avg(c).alias(f"mean_{c}") for c in FEATURES], F.avg("is_ultra").alias("premium_share"))
