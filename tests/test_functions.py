"""Column functions and the t distribution, on small hand-made rows."""

import math

import pytest
from pyspark.sql import functions as F

from tariffscope.functions import billable_minutes, month_of_year, round_half_even, valid_date_text, year_month
from tariffscope.functions.stats import t_two_sided_p


def test_date_text_rules(spark):
    rows = [("2018-01-04",), ("2018-01-04 10:11:12",), ("2018-02-30",), ("0000-00-00",), ("  ",),
            ("",), ("N/A",), (None,), (" 2018-01-04",), ("2018-01-04 24:00:00",), ("2019-03-31",)]
    df = spark.createDataFrame(rows, "d string")
    got = df.select("d", valid_date_text("d").alias("ok"), year_month("d").alias("ym"),
                    month_of_year("d").alias("moy")).collect()
    by = {r["d"]: r for r in got}
    assert by["2018-01-04"]["ym"] == "2018-01" and by["2018-01-04"]["moy"] == 1
    assert by["2018-01-04 10:11:12"]["ok"]
    assert by["2019-03-31"]["ym"] == "2019-03"
    for bad in ("2018-02-30", "0000-00-00", "  ", "", "N/A", None, " 2018-01-04", "2018-01-04 24:00:00"):
        assert by[bad]["ok"] is False and by[bad]["ym"] is None and by[bad]["moy"] is None


def test_rounding_rules_sum_as_documented(spark):
    # Durations 0, 0.2, 1.0, 1.01, NULL, NaN and -2 under each rule.
    df = spark.createDataFrame([(0.0,), (0.2,), (1.0,), (1.01,), (None,), (float("nan"),), (-2.0,)],
                               "d double")
    sums = df.agg(*[F.coalesce(F.sum(billable_minutes("d", rule)), F.lit(0)).alias(rule)
                    for rule in ("none", "ceil_min1", "ceil_zero_to_one")]).first()
    assert math.isclose(sums["none"], 0.21)
    assert sums["ceil_min1"] == 8  # each of the seven calls bills at least one minute
    assert sums["ceil_zero_to_one"] == 1 + 1 + 1 + 2 - 2


def test_half_even_cents(spark):
    df = spark.createDataFrame([(20.625,), (20.635,), (2.5,), (-1.005,)], "v double")
    got = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert got[0] == 20.62 and got[1] == 20.64
    assert [r[0] for r in df.select(round_half_even("v", 0)).collect()][2] == 2.0


@pytest.mark.parametrize("t", [0.0, 0.5, 1.7320508, 3.0, 10.0])
def test_p_value_closed_forms(t):
    assert math.isclose(t_two_sided_p(t, 1), 1 - 2 * math.atan(abs(t)) / math.pi, rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(t_two_sided_p(t, 2), 1 - abs(t) / math.sqrt(2 + t * t), rel_tol=1e-9, abs_tol=1e-12)


def test_p_value_large_dof_tends_to_normal():
    normal = math.erfc(1.96 / math.sqrt(2))
    assert math.isclose(t_two_sided_p(1.96, 1e6), normal, rel_tol=1e-4)
    assert t_two_sided_p(None, 3) is None and t_two_sided_p(1.0, 0) is None
