"""Billing rules on hand-worked subscriber-months (made-up subscribers and tariffs)."""

import pytest
from pyspark.sql import functions as F

from tariffscope.operators.billing import bill_user_months, calculate_revenue
from tariffscope.operators.hypothesis import welch_ttest
from tariffscope.plans.billing import billed_user_months
from tariffscope.sources.tables import standardize_usage

PLANS = [("surf", 50, 15360, 500, 20.0, 10.0, 0.03, 0.03), ("ultimate", 1000, 30720, 3000, 70.0, 7.0, 0.01, 0.01)]
PLAN_SCHEMA = ("plan_name string, messages_included bigint, mb_per_month_included bigint, minutes_included bigint, "
               "usd_monthly_pay double, usd_per_gb double, usd_per_message double, usd_per_minute double")


def _priced(spark, plan, minutes, messages, mb):
    plans = spark.createDataFrame(PLANS, PLAN_SCHEMA)
    usage = spark.createDataFrame([(1, "2018-05", plan, float(minutes), messages, float(mb))],
                                  "user_id long, month string, plan string, total_minutes double, "
                                  "messages_sent long, data_volume_mb double")
    joined = usage.join(plans, usage["plan"] == plans["plan_name"], "left").drop("plan_name")
    return calculate_revenue(joined).first()["monthly_revenue"]


@pytest.mark.parametrize("plan,minutes,messages,mb,revenue", [
    ("surf", 0, 0, 0, 20.00),
    ("surf", 500, 50, 15360, 20.00),
    ("surf", 600, 60, 15872, 28.30),
    ("surf", 0, 0, 15361, 20.01),
    ("surf", 0, 0, 15424, 20.62),  # 20.625 rounds half to even
    ("ultimate", 3100, 1010, 32768, 85.10),
    ("legacy", 600, 60, 2048, 0.00),
])
def test_hand_worked_bills(spark, plan, minutes, messages, mb, revenue):
    assert _priced(spark, plan, minutes, messages, mb) == pytest.approx(revenue, abs=1e-9)


def _tables(spark, calls, messages, internet, users):
    c = spark.createDataFrame(calls, "id string, user_id long, call_date string, duration double")
    m = spark.createDataFrame(messages, "id string, user_id long, message_date string")
    i = spark.createDataFrame(internet, "id string, user_id long, session_date string, mb_used double")
    u = spark.createDataFrame(users, "user_id long, plan string, city string")
    return standardize_usage(c, m, i, u, spark.createDataFrame(PLANS, PLAN_SCHEMA))


def test_months_bad_dates_and_unknown_users(spark):
    t = _tables(
        spark,
        calls=[("a", 1, "2018-01-03", 1.5), ("b", 1, "2019-01-03 10:00:00", 2.0), ("c", 1, "bad", 4.0),
               ("d", 9, "2018-01-05", 3.0)],
        messages=[("m", 1, "bad"), ("n", 2, "2018-03-01")],
        internet=[("s", 1, "2018-01-09", float("nan")), ("t", 1, None, 10.0)],
        users=[(1, "surf", "A NY-NJ-PA"), (2, "Surf", None)])
    rows = {(r["user_id"], r["month"]): r for r in bill_user_months(t).collect()}
    assert set(rows) == {(1, "2018-01"), (1, "2019-01"), (1, None), (9, "2018-01"), (2, "2018-03")}
    assert rows[(1, None)]["total_minutes"] == 4.0 and rows[(1, None)]["messages_sent"] == 1
    assert rows[(1, None)]["data_volume_mb"] == 10.0
    assert rows[(1, "2018-01")]["data_volume_mb"] == 0.0  # NaN adds nothing
    assert rows[(9, "2018-01")]["plan"] is None and rows[(9, "2018-01")]["monthly_revenue"] == 0.0
    assert rows[(2, "2018-03")]["usd_monthly_pay"] == 0.0  # tariff names match exactly
    assert rows[(1, "2018-01")]["monthly_revenue"] == 20.0


def test_bills_do_not_depend_on_partitioning(spark, sf001):
    base = billed_user_months(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = billed_user_months(spark, sf001)
        assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_known_plan_bill_is_at_least_its_base_fee(spark, sf001):
    billed = billed_user_months(spark, sf001)
    assert billed.where(F.col("usd_monthly_pay") > 0).where(
        F.col("monthly_revenue") < F.col("usd_monthly_pay")).count() == 0


def test_welch_example_and_symmetry(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4)] +
                               [("b", float(v)) for v in (2, 4, 6, 8)], "g string, v double")
    ab = welch_ttest(df, "v", F.col("g") == "a", F.col("g") == "b").first()
    ba = welch_ttest(df, "v", F.col("g") == "b", F.col("g") == "a").first()
    assert ab["t_stat"] == pytest.approx(-1.7320508, abs=1e-7)
    assert ab["dof"] == pytest.approx(4.4117647, abs=1e-7)
    assert ba["t_stat"] == pytest.approx(-ab["t_stat"]) and ba["p_value"] == pytest.approx(ab["p_value"])
    assert 0.1 < ab["p_value"] < 0.2


def test_welch_undefined_for_tiny_or_constant_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 3.0)], "g string, v double")
    r = welch_ttest(df, "v", F.col("g") == "a", F.col("g") == "b").first()
    assert r["t_stat"] is None and r["p_value"] is None and r["reject"] is None
    const = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0), ("b", 2.0)], "g string, v double")
    assert welch_ttest(const, "v", F.col("g") == "a", F.col("g") == "b").first()["t_stat"] is None
