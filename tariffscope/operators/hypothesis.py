"""Welch's unequal-variance t-test as one aggregation.

Group sizes, means and sample variances of both groups come from a single pass
of conditional aggregates; only the resulting one-row frame reaches the p-value
function. Observations are subscriber-months, so one subscriber's months are
treated as independent, as the profitability reports do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffscope.functions.numeric import nan_to_null
from tariffscope.functions.stats import t_test_p_value
from tariffscope.operators.revenue import REGION_PATTERN, in_region

TEST_COLUMNS = ["n_a", "n_b", "mean_a", "mean_b", "t_stat", "dof", "p_value", "reject"]


def welch_ttest(df: DataFrame, value: str, in_a: Column, in_b: Column,
                alpha: float = 0.05) -> DataFrame:
    """Test mean ``value`` of group a (rows where ``in_a``) minus group b.

    t, dof and p are NULL when a group has fewer than two values or both sample
    variances are 0; ``reject`` is ``p < alpha`` (NULL with p). Missing values
    are omitted.
    """
    v = nan_to_null(F.col(value).cast("double"))
    va = F.when(F.coalesce(in_a, F.lit(False)), v)
    vb = F.when(F.coalesce(in_b, F.lit(False)), v)
    stats = df.agg(
        F.count(va).alias("n_a"), F.count(vb).alias("n_b"),
        F.avg(va).alias("mean_a"), F.avg(vb).alias("mean_b"),
        F.var_samp(va).alias("var_a"), F.var_samp(vb).alias("var_b"))
    se_a = F.col("var_a") / F.col("n_a")
    se_b = F.col("var_b") / F.col("n_b")
    defined = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("var_a") > 0) | (F.col("var_b") > 0))
    t = F.when(defined, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(se_a + se_b))
    dof = F.when(defined, (se_a + se_b) * (se_a + se_b)
                 / (se_a * se_a / (F.col("n_a") - 1) + se_b * se_b / (F.col("n_b") - 1)))
    tested = stats.withColumns({"t_stat": t, "dof": dof})
    tested = tested.withColumn("p_value", t_test_p_value("t_stat", "dof"))
    return tested.withColumn("reject", F.col("p_value") < F.lit(alpha)).select(*TEST_COLUMNS)


def plan_revenue_test(billed: DataFrame, a: str = "ultimate", b: str = "surf",
                      alpha: float = 0.05) -> DataFrame:
    """Monthly revenue of plan ``a`` minus plan ``b`` (plan names compared lower-cased,
    not trimmed)."""
    plan = F.lower(F.col("plan"))
    return welch_ttest(billed, "monthly_revenue", plan == a.lower(), plan == b.lower(), alpha)


def region_revenue_test(billed: DataFrame, pattern: str = REGION_PATTERN,
                        alpha: float = 0.05) -> DataFrame:
    """Monthly revenue of cities matching ``pattern`` (ignoring case) minus all others,
    NULL and empty cities included in the others."""
    inside = in_region("city", pattern)
    return welch_ttest(billed, "monthly_revenue", inside, ~inside, alpha)
