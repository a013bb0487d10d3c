"""Call-anchored views and churn rules on hand-made rows (made-up subscribers)."""

from pyspark.sql import functions as F

from tariffscope.operators.churn import churn_by_plan, retention_comparison, user_activity
from tariffscope.operators.distributions import box_summary, histogram
from tariffscope.operators.views import monthly_usage
from tariffscope.sources.tables import standardize_usage
from tests.test_billing import PLAN_SCHEMA, PLANS

BEHAVIOR = "user_id long, calls long, minutes double, messages long, mb_used double, is_ultra int"


def test_user_without_calls_gets_one_null_month_row(spark):
    c = spark.createDataFrame([], "id string, user_id long, call_date string, duration double")
    m = spark.createDataFrame([("m1", 5, "2018-03-02")], "id string, user_id long, message_date string")
    i = spark.createDataFrame([], "id string, user_id long, session_date string, mb_used double")
    u = spark.createDataFrame([(5, "surf", "X")], "user_id long, plan string, city string")
    t = standardize_usage(c, m, i, u, spark.createDataFrame(PLANS, PLAN_SCHEMA))
    rows = monthly_usage(t.users, t.calls, t.messages, t.internet).collect()
    assert len(rows) == 1 and rows[0]["month"] is None
    assert rows[0]["messages_sent"] == 0 and rows[0]["total_minutes"] == 0.0


def test_activity_rules(spark):
    df = spark.createDataFrame([
        (1, 0, 5.0, 0, 0.0, 0),          # minutes ignored: inactive
        (2, None, 0.0, 0, 0.0, 0),       # a sum over no values counts as active
        (3, 0, 0.0, 0, float("nan"), 1),  # NaN skipped, sum over no values: active
        (4, 0, 0.0, 0, 0.0, 1), (4, 0, 0.0, 0, 0.0, 1),  # repeated inactive rows
    ], BEHAVIOR)
    flags = {r["user_id"]: r["last_activity"] for r in user_activity(df).collect()}
    assert flags == {1: 0, 2: 1, 3: 1, 4: 0}
    churn = {r["is_ultra"]: r for r in churn_by_plan(user_activity(df)).collect()}
    assert churn[0]["total_users"] == 2 and churn[0]["churned_users"] == 1
    assert churn[0]["churn_rate"] == 0.5 and churn[1]["retention_rate"] == 0.5


def test_equal_retention_goes_to_basic(spark):
    churn = spark.createDataFrame([(0, 10, 1, 0.1, 0.9), (1, 20, 2, 0.1, 0.9)],
                                  "is_ultra int, total_users long, churned_users long, churn_rate double, "
                                  "retention_rate double")
    assert retention_comparison(churn).first()["better_plan"] == "basic"


def test_histogram_and_box_examples(spark):
    df = spark.createDataFrame([("p", float(v)) for v in (0, 1, 2, 3)], "plan string, v double")
    counts = [r["rows"] for r in histogram(df, "v", bins=3).orderBy("bin").collect()]
    assert counts == [1, 1, 2]
    one = spark.createDataFrame([("p", 5.0), ("p", 5.0)], "plan string, v double")
    assert [r["rows"] for r in histogram(one, "v", bins=3).orderBy("bin").collect()] == [2, 0, 0]
    box = spark.createDataFrame([("p", float(v)) for v in (1, 2, 3, 4, 100)], "plan string, v double")
    b = box_summary(box, "v").first()
    assert (b["q1"], b["median"], b["q3"]) == (2.0, 3.0, 4.0)
    assert (b["lower_whisker"], b["upper_whisker"], b["outliers"]) == (1.0, 4.0, 1)
    assert b["rows"] == 5 and box.where(F.col("v") > 4).count() == 1
