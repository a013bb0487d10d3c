"""Distribution tables behind revenue and usage charts.

Each function returns the numbers a chart draws (bin counts, density curve,
box statistics, trend line) as a DataFrame, computed on the cluster. Global
bounds are scalar subqueries: Spark runs them once and inlines the value,
so no join against a one-row frame is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffscope.functions.dates import month_index
from tariffscope.functions.numeric import nan_to_null


def _values(df: DataFrame, value: str, by: str) -> DataFrame:
    return (df.where(F.col(by).isNotNull())
            .select(F.col(by), nan_to_null(F.col(value).cast("double")).alias("v"))
            .where(F.col("v").isNotNull()))


def histogram(df: DataFrame, value: str, by: str = "plan", bins: int = 30) -> DataFrame:
    """Counts of ``value`` per ``by`` group in ``bins`` equal-width bins shared by all groups.

    Bin k holds ``lo + k*w <= v < lo + (k+1)*w`` with ``w = (hi - lo) / bins``;
    the last bin also holds ``hi``; when ``hi == lo`` everything is in bin 0.
    Every group gets all bins, empty ones with 0 rows.
    """
    vals = _values(df, value, by)
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((F.col("v") - lo) / width).cast("int")
    k = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    # Correct floating-point edge cases so the bin honours its written bounds.
    k = F.when(lo + k * width > F.col("v"), k - 1).otherwise(k)
    k = F.when((k < bins - 1) & (lo + (k + 1) * width <= F.col("v")), k + 1).otherwise(k)
    k = F.when(hi == lo, F.lit(0)).otherwise(k)
    # One pass: every group keeps a fixed array of bin counts, so empty bins come
    # out as zeros without a grid join.
    binned = vals.select(F.col(by), k.alias("bin"))
    counts = binned.groupBy(by).agg(
        F.array(*[F.count_if(F.col("bin") == b) for b in range(bins)]).alias("counts"))
    exploded = counts.select(F.col(by), F.posexplode("counts").alias("bin", "rows"))
    return exploded.select(
        F.col(by), F.col("bin").cast("int").alias("bin"),
        (lo + F.col("bin") * width).alias("bin_start"),
        (lo + (F.col("bin") + 1) * width).alias("bin_end"),
        F.col("rows").cast("bigint").alias("rows"))


def density_curve(df: DataFrame, value: str, by: str = "plan", points: int = 200) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on ``points`` grid points.

    Bandwidth is Scott's rule, ``stddev_samp * n^(-1/5)``; the grid spans the
    group's own range. Groups with fewer than two rows or zero variance give no
    rows. Rows are first reduced to (group, value, count), so the work grows
    with distinct values times grid points, not with raw rows.
    """
    vals = _values(df, value, by)
    stats = (vals.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
        F.min("v").alias("lo"), F.max("v").alias("hi"))
        .where((F.col("n") >= 2) & (F.col("sd") > 0))
        .withColumn("h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    counts = vals.groupBy(by, "v").agg(F.count(F.lit(1)).alias("c"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    grid = (counts.join(stats, by)
            .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("x", F.col("lo") + F.col("point") * step))
    z = (F.col("x") - F.col("v")) / F.col("h")
    kernel = F.col("c") * F.exp(-0.5 * z * z)
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    return (grid.groupBy(by, "point", "x", "n", "h").agg(F.sum(kernel).alias("k"))
            .select(F.col(by), F.col("point").cast("int").alias("point"), "x",
                    (F.col("k") / norm).alias("density")))


def box_summary(df: DataFrame, value: str, by: str = "plan") -> DataFrame:
    """Quartiles (linear interpolation), whiskers at 1.5 IQR and outlier counts per group."""
    # Rows are counted by value first, so a group's size doesn't weigh on the join below.
    vals = _values(df, value, by).groupBy(by, "v").agg(F.count(F.lit(1)).alias("n"))
    quart = (vals.groupBy(by).agg(
        F.sum("n").alias("rows"),
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).alias("q"))
        .select(by, "rows", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                F.col("q")[2].alias("q3")))
    fenced = vals.join(quart, by).withColumns({
        "lo_fence": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "hi_fence": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    inside = (F.col("v") >= F.col("lo_fence")) & (F.col("v") <= F.col("hi_fence"))
    return (fenced.groupBy(by, "rows", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).alias("outliers"))
        .select(by, F.col("rows").cast("bigint").alias("rows"), "q1", "median", "q3",
                "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint").alias("outliers")))


def linear_trend(df: DataFrame, y: str, x_col, by: str = "plan") -> DataFrame:
    """Ordinary least-squares slope and intercept of ``y`` on ``x_col`` per group."""
    pts = df.where(F.col(by).isNotNull()).select(F.col(by), x_col.cast("double").alias("x"),
                                                 F.col(y).cast("double").alias("y"))
    pts = pts.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return pts.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.var_pop("x") > 0, F.regr_slope("y", "x")).alias("slope"),
        F.when(F.var_pop("x") > 0, F.regr_intercept("y", "x")).alias("intercept"))


def revenue_trend(billed: DataFrame, base_year: int = 2018) -> DataFrame:
    """Revenue trend per plan on a running month index (``base_year``-01 is 1)."""
    dated = billed.where(F.col("month").isNotNull())
    return linear_trend(dated, "monthly_revenue", month_index("month", base_year), "plan")


def approx_quantiles(df: DataFrame, value: str, by: str = "plan",
                     probabilities=(0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group with rank error about ``1 / accuracy``.

    A mergeable sketch per group; memory does not grow with distinct values.
    """
    vals = _values(df, value, by)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    est = vals.groupBy(by).agg(F.percentile_approx("v", probs, accuracy).alias("qs"))
    return (est.select(F.col(by), F.posexplode(F.arrays_zip(probs.alias("q"), F.col("qs").alias("value"))))
            .select(by, F.col("col.q").alias("q"), F.col("col.value").alias("value")))
