"""Refunds, allowances, churn over time, cheapest plans, cohorts and forecasts on a few
subscribers made up for these tests, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tariffscope.operators.allowances import allowance_exceeded_dates
from tariffscope.operators.behavior import BEHAVIOR_TYPES
from tariffscope.operators.billing import bill_user_months
from tariffscope.operators.churn import churn_by_usage_decile, monthly_churn_by_plan
from tariffscope.operators.cohorts import cohort_lifetime_value
from tariffscope.operators.forecast import forecast_revenue
from tariffscope.operators.ordering import running_sums
from tariffscope.operators.refunds import resent_record_refunds
from tariffscope.operators.repricing import cheapest_plans, tariff_scenarios
from tariffscope.operators.revenue_changes import revenue_change_causes
from tariffscope.operators.unbilled import unbilled_months
from tariffscope.operators.usage import monthly_rollup, usage_by_user_month
from tariffscope.sources.tables import standardize_usage

PLANS = [("basic", 10, 1024, 100, 20.0, 10.0, 0.5, 1.0), ("premium", 100, 4096, 1000, 60.0, 5.0, 0.1, 0.1)]
PLAN_COLUMNS = ["plan_name", "messages_included", "mb_per_month_included", "minutes_included", "usd_monthly_pay", "usd_per_gb",
                "usd_per_message", "usd_per_minute"]


def tables(spark, calls=(), messages=(), internet=(), users=(), plans=PLANS):
    frame = spark.createDataFrame(plans, PLAN_COLUMNS) if plans else spark.createDataFrame([], ", ".join(f"{c} string" for c in PLAN_COLUMNS))
    return standardize_usage(
        spark.createDataFrame(list(calls), "id string, user_id long, call_date string, duration double"),
        spark.createDataFrame(list(messages), "id string, user_id long, message_date string"),
        spark.createDataFrame(list(internet), "id string, user_id long, session_date string, mb_used double"),
        spark.createDataFrame(list(users), "user_id long, plan string, city string"), frame)


def rows(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_refunds_of_copies(spark):
    nan = float("nan")
    t = tables(spark,
               calls=[("a", 1, "2018-01-02", 90.0)] * 3 + [("b", 1, "2018-02-02", 5.0)] * 2 + [("c", 2, None, 1.0)] * 2
               + [("d", 3, "2018-01-01", -1.0)] * 2 + [("e", 3, "2018-01-01", 102.0), ("n", 1, "2018-03-01", nan), ("n", 1, "2018-03-01", nan)],
               messages=[(None, 4, "2018-01-01")] * 30, users=[(1, "basic", ""), (2, "other", ""), (3, "basic", "")])
    found = rows(resent_record_refunds(t), "user_id", "month")
    assert set(found) == {(1, "2018-01"), (1, "2018-02"), (2, None), (3, "2018-01"), (1, "2018-03")}  # rows without an id aren't copies
    assert found[1, "2018-01"][3:] == (2, 0, 0, 190.0, 20.0, 170.0)
    assert found[1, "2018-02"]["refund"] == 0.0 and found[1, "2018-03"]["refund"] == 0.0
    assert found[2, None]["billed_revenue"] == 0.0
    assert found[3, "2018-01"]["refund"] == -1.0  # a copied negative duration


def test_allowances_are_exceeded_on_the_first_such_day(spark):
    t = tables(spark, calls=[("a", 1, "2018-01-09 10:00:00", 60.0), ("b", 1, "2018-01-03", 40.0), ("c", 1, "2018-01-09", 0.01), ("d", 1, "2018-01-20", -5.0),
                             ("e", 1, "2018-02-01", 100.0), ("f", 2, "2018-01-01", 500.0), ("g", 1, "bad", 500.0)],
               messages=[(str(i), 1, f"2018-01-{i:02}") for i in range(1, 13)], internet=[("x", 1, "2018-01-31", None), ("y", 1, "2018-01-31", 1024.0)],
               users=[(1, "basic", None), (2, "Basic", None)])
    found = [(r["month"], r["service"], r["included"], str(r["exceeded_on"]), r["month_usage"]) for r in allowance_exceeded_dates(t).collect()]
    assert sorted(found) == [("2018-01", "messages", 10, "2018-01-11", 12.0), ("2018-01", "minutes", 100, "2018-01-09", 95.01)]


def test_churn_from_month_to_month(spark):
    t = tables(spark, calls=[("a", 1, "2018-11-02", 0.0), ("b", 1, "2019-01-02", 1.0), ("c", 2, "2018-12-31", 1.0), ("d", 2, "2019-01-31", 1.0)],
               internet=[("e", 2, "2018-11-05", 0.0), ("f", 3, "2018-11-05", 0.1), ("g", 3, "2019-04-05", float("nan"))],
               users=[(1, "basic", None), (2, "basic", None)])
    found = {k: tuple(r)[2:] for k, r in rows(monthly_churn_by_plan(t), "month", "plan").items()}
    assert found == {("2018-11", "basic"): (1, 0, 0, None, 1, 0), ("2018-12", "basic"): (1, 1, 1, 1.0, 1, 0),
                     ("2019-01", "basic"): (2, 1, 0, 0.0, 0, 1), ("2018-11", None): (1, 0, 0, None, 1, 0), ("2018-12", None): (0, 1, 1, 1.0, 0, 0)}


def test_cheapest_plan(spark):
    t = tables(spark, calls=[("a", 1, "2018-01-01", 300.0), ("b", 1, "bad", 1.0), ("c", 2, "2018-01-01", 140.0), ("d", 3, "2018-01-01", 140.0)],
               users=[(1, "basic", None), (2, "premium", None), (3, "Premium", None)])
    found = rows(cheapest_plans(usage_by_user_month(t.calls, t.messages, t.internet), t.users, t.plans), "user_id")
    assert found[1,][1:] == ("basic", 2, 240.0, "premium", 120.0, 120.0)
    assert found[2,][1:] == ("premium", 1, 60.0, "premium", 60.0, 0.0)  # a tie stays with the current plan
    assert found[3,][1:] == ("Premium", 1, None, "basic", 60.0, None)   # else it goes to the first name
    none = cheapest_plans(usage_by_user_month(t.calls, t.messages, t.internet), t.users, t.plans.where("false"))
    assert {tuple(r)[2:] for r in none.collect()} == {(2, None, None, None, None), (1, None, None, None, None)}


def test_months_billed_at_nothing(spark):
    t = tables(spark, calls=[(str(i), i, "2018-01-01", 110.0) for i in range(1, 8)],
               users=[(1, "basic", None), (2, " BASIC\n", None), (3, "old", None), (4, " \t", None), (5, None, None), (6, "premium.", None)])
    found = {k[0]: tuple(r)[2:] for k, r in rows(unbilled_months(usage_by_user_month(t.calls, t.messages, t.internet), t.users, t.plans), "user_id").items()}
    assert found == {2: (" BASIC\n", "misspelt plan", "basic", 30.0), 3: ("old", "no tariff", None, None), 4: (" \t", "no plan", None, None),
                     5: (None, "no plan", None, None), 6: ("premium.", "no tariff", None, None), 7: (None, "unknown subscriber", None, None)}


def test_causes_of_revenue_changes(spark):
    t = tables(spark, calls=[("a", 1, "2018-12-01", 110.0), ("b", 1, "2019-01-01", 103.5), ("c", 2, "2018-12-01", 1.0), ("d", 2, "2019-03-01", 1.0),
                             ("e", 3, "2019-01-09", 1.0), ("f", 4, "2019-04-01", 1.0), ("g", 5, "2018-01-01", 1.0), ("h", 1, "bad", 999.0)],
               users=[(1, "basic", None), (2, "basic", None), (3, "basic", None), (4, "premium", None), (5, "Basic", None)])
    found = {k: tuple(r)[2:] for k, r in rows(revenue_change_causes(bill_user_months(t), t.plans), "plan", "month").items()}
    assert found == {("basic", "2018-12"): (0, 50, 50, 0, 0, 0, 0, 0), ("basic", "2019-01"): (50, 43.5, 20, 0, -20, -6.5, 0, 0),
                     ("basic", "2019-02"): (43.5, 0, 0, 0, -43.5, 0, 0, 0), ("basic", "2019-03"): (0, 20, 0, 20, 0, 0, 0, 0),
                     ("basic", "2019-04"): (20, 0, 0, 0, -20, 0, 0, 0), ("premium", "2019-04"): (0, 60, 60, 0, 0, 0, 0, 0)}


def test_price_scenarios(spark):
    t = tables(spark, calls=[("a", 1, "2018-01-01", 140.0), ("b", 2, "2018-01-01", 140.0), ("c", 3, "2018-01-01", 1.0)],
               users=[(1, "basic", None), (2, "premium", None), (3, "Basic", None)])
    usage = usage_by_user_month(t.calls, t.messages, t.internet)
    found = {k: tuple(r)[3:] for k, r in rows(tariff_scenarios(usage, t.users, t.plans, (0.5, 1.0, 2.0)), "changed_plan", "fee_factor", "gb_factor").items()}
    assert len(found) == 18
    assert found["basic", 1.0, 1.0] == found["premium", 1.0, 2.0] == (120.0, 120.0, 1, 1)  # both cost 60, so all stay
    assert found["basic", 0.5, 1.0] == (110.0, 100.0, 1, 2)
    assert found["premium", 2.0, 1.0] == (180.0, 120.0, 1, 0)
    one = tariff_scenarios(usage, t.users, t.plans.where("plan_name = 'basic'"), (2.0,)).collect()
    assert [tuple(r)[3:] for r in one] == [(80.0, 80.0, 1, 1)]


BILLS = "user_id long, plan string, month string, monthly_revenue double"


def test_cohorts_have_all_ages(spark):
    billed = spark.createDataFrame([(1, "a", "2018-11", 10.0), (2, "a", "2018-11", 20.0), (1, "a", "2019-01", 5.0), (3, None, "2019-01", 1.0),
                                    (4, "a", None, 99.0)], BILLS)
    found = {k: tuple(r)[3:] for k, r in rows(cohort_lifetime_value(billed), "plan", "cohort", "age").items()}
    assert found == {("a", "2018-11", 0): (2, 2, 1.0, 30.0, 15.0), ("a", "2018-11", 1): (2, 0, 0.0, 30.0, 15.0),
                     ("a", "2018-11", 2): (2, 1, 0.5, 35.0, 17.5), (None, "2019-01", 0): (1, 1, 1.0, 1.0, 1.0)}


def test_forecast_ignores_an_outlier_and_held_back_months(spark):
    line = [(1, "a", f"2018-{m:02}", 100.0 + 10 * m + (5000 if m == 4 else 0)) for m in range(1, 13)]
    billed = spark.createDataFrame([*line, (2, "new", "2018-12", 7.0), (3, None, "2019-05", 1.0), (4, "a", None, 1.0)], BILLS)
    found = rows(forecast_revenue(billed), "plan", "month")
    assert [found["a", m]["forecast"] for m in ("2018-10", "2018-12", "2019-01", "2019-03")] == pytest.approx([200, 220, 230, 250])
    assert found["a", "2018-11"]["actual"] == 210.0 and found["a", "2019-01"]["actual"] is None
    assert [(found["new", m]["actual"], found["new", m]["forecast"]) for m in ("2018-10", "2018-12", "2019-01")] == [(0.0, None), (7.0, None), (None, None)]
    assert len(found) == 12


def test_equal_usage_shares_a_decile(spark):
    schema = ", ".join(f"{c} {t}" for c, t in BEHAVIOR_TYPES.items())
    made = [(i, 0, 0.0, 0, 0.0, 0) for i in range(4)] + [(i, 1, float(i), 0, 0.0, 0) for i in range(4, 20)]
    made += [(19, 1, 19.0, 0, 0.0, 0), (20, 0, float("nan"), 0, 0.0, 1), (21, None, 1.0, None, 0.0, 1)]
    found = [tuple(r) for r in churn_by_usage_decile(spark.createDataFrame(made, schema)).orderBy("decile").collect()]
    assert found == [(None, 2, 1, 0.5), (1, 4, 4, 1.0), *[(d, 2, 0, 0.0) for d in range(3, 11)]]


def test_rollup_of_missing_values(spark):
    made = spark.createDataFrame([(1, "2018-01-01", "2"), (1, "2018-01-09", "-3.5"), (1, "2018-01-02", "n/a"), (2, "x", None), (None, "2018-01-01", "1")],
                                 "who long, day string, amount string")
    found = monthly_rollup(made, "day", "amount", {"n": "rows", "total": "sum", "low": "min", "mean": "mean"}, key="who")
    assert {tuple(r) for r in found.collect()} == {(1, "2018-01", 3, -1.5, -3.5, -0.75), (2, None, 1, 0.0, None, None)}
    with pytest.raises(ValueError):
        monthly_rollup(made, "day", "amount", {"x": "median"}, key="who")


def test_text_tariffs_and_counted_messages(spark):
    t = tables(spark, users=[(1, "basic", None)], plans=[tuple(map(str, PLANS[0]))[:-1] + ("free",)], calls=[("a", 1, "2018-01-01", 500.0)])
    counted = spark.createDataFrame([(1, "2018-01-01", "12"), (1, "2018-01-02", "n/a")], "user_id long, message_date string, messages string")
    calls, internet = (df.withColumnRenamed("date_text", "date") for df in (t.calls, t.internet))
    t = standardize_usage(calls, counted, internet, t.users, t.plans)
    assert tuple(bill_user_months(t).select("messages_sent", "monthly_revenue").first()) == (12, 21.0)  # an unreadable price is 0


def test_running_sums_match_a_window(spark):
    made = spark.range(500).select((F.col("id") * 37 % 101).alias("x"), "id")
    found = running_sums(made, [F.col("x"), F.col("id").desc()], {"before": "id"}).collect()
    total = 0
    for r in sorted(found, key=lambda r: (r["x"], -r["id"])):
        assert (r["before"], r["before_total"]) == (total, 499 * 250)
        total += r["id"]


@pytest.mark.parametrize("report", [resent_record_refunds, allowance_exceeded_dates, monthly_churn_by_plan])
def test_empty_usage(spark, report):
    assert report(tables(spark, users=[(1, "basic", None)])).collect() == []
