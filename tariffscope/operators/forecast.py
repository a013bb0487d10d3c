"""Revenue forecasts by a line that outliers can't tilt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffscope.functions.dates import month_index, month_of_index
from tariffscope.functions.numeric import exact_sum


def array_median(values: Column) -> Column:
    """Median of an array of numbers; an even count takes the mean of the middle two."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def pairwise_slopes(points: Column) -> Column:
    """Slopes between all pairs of an array of (x, y) points in ascending order of x."""
    return F.flatten(F.transform(points, lambda p, i: F.transform(
        F.slice(points, i + 2, F.size(points)), lambda q: (q["y"] - p["y"]) / (q["x"] - p["x"]))))


def forecast_revenue(billed: DataFrame, months: int = 3) -> DataFrame:
    """Forecast each plan's revenue for the next ``months`` months, and for the last
    ``months`` known ones from what came before them.

    A plan's series runs from its first month to the latest month of all plans, with 0 for
    months without bills. The line has the median of all pairwise slopes and the median
    intercept. Bills are summed by plan and month first: what is left is one array per plan,
    with one entry per month. ``forecast`` is NULL with fewer than two months to fit.
    """
    known = billed.where("plan is not null and month is not null").groupBy("plan", month_index("month").alias("x")).agg(
        exact_sum("monthly_revenue").alias("y"))
    plans = known.withColumn("last", F.max("x").over(Window.partitionBy())).groupBy("plan", "last").agg(
        F.min("x").alias("first"), F.map_from_entries(F.collect_list(F.struct("x", "y"))).alias("by_month"))
    value = lambda x: F.coalesce(F.get(F.array(F.col("by_month")[x]), F.lit(0)), F.lit(0.0))
    series = plans.withColumn("all", F.transform(F.sequence("first", "last"), lambda x: F.struct(x.alias("x"), value(x).alias("y"))))
    series = series.withColumn("past", F.filter("all", lambda p: p["x"] <= F.col("last") - months))
    fits = series.select("plan", "last", "by_month", F.explode(F.array(
        F.struct(F.lit(0).alias("ahead"), F.col("all").alias("points")),
        F.struct(F.lit(-months).alias("ahead"), F.col("past").alias("points")))).alias("fit")).select("*", "fit.*")
    lines = fits.withColumn("slope", array_median(pairwise_slopes(F.col("points"))))
    lines = lines.withColumn("intercept", array_median(F.transform("points", lambda p: p["y"] - F.col("slope") * p["x"])))
    ahead = lines.withColumn("x", F.explode(F.sequence(F.col("last") + F.col("ahead") + 1, F.col("last") + F.col("ahead") + months)))
    return ahead.select("plan", month_of_index("x").alias("month"), F.when(F.col("ahead") < 0, value(F.col("x"))).alias("actual"),
                        (F.col("intercept") + F.col("slope") * F.col("x")).alias("forecast"))
