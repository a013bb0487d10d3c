"""Incremental bills equal a full rebuild; rollups conserve totals."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tariffscope.operators.billing import bill_user_months
from tariffscope.operators.usage import monthly_minutes
from tariffscope.plans.billing import upsert_bills
from tariffscope.sources.tables import load_usage_tables, read_table, standardize_usage


def _half(df, first: bool):
    cut = F.abs(F.xxhash64("id")) % 10 < 8
    return df.where(cut if first else ~cut)


def test_upsert_equals_full_bill_and_rerun_is_stable(spark, sf001, tmp_path):
    t = load_usage_tables(spark, sf001)
    raw = [read_table(spark, sf001, n) for n in ("calls", "messages", "internet")]
    first = standardize_usage(*(_half(x, True) for x in raw), t.users, t.plans)
    second = standardize_usage(*(_half(x, False) for x in raw), t.users, t.plans)
    path = str(tmp_path / "bills")
    upsert_bills(first, first, path)
    after = upsert_bills(t, second, path)
    full = bill_user_months(t)
    assert after.exceptAll(full).count() == 0 and full.exceptAll(after).count() == 0
    again = upsert_bills(t, second, path)  # a rerun of the same increment
    assert again.exceptAll(full).count() == 0 and again.count() == full.count()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["2018-01-05", "2018-02-01", "bad", None]),
                          st.one_of(st.none(), st.floats(-5, 500), st.just(float("nan")))), min_size=1, max_size=30))
def test_minutes_rollup_conserves_total(spark, rows):
    # Made-up call records with odd dates and durations.
    calls = spark.createDataFrame([(f"c{i}", u, d, x) for i, (u, d, x) in enumerate(rows)],
                                  "id string, user_id long, call_date string, duration double")
    empty_m = spark.createDataFrame([], "id string, user_id long, message_date string")
    empty_i = spark.createDataFrame([], "id string, user_id long, session_date string, mb_used double")
    users = spark.createDataFrame([], "user_id long, plan string, city string")
    plans = spark.createDataFrame([], "plan_name string, minutes_included long, messages_included long, "
                                      "mb_per_month_included long, usd_monthly_pay double, usd_per_minute double, "
                                      "usd_per_message double, usd_per_gb double")
    t = standardize_usage(calls, empty_m, empty_i, users, plans)
    got = monthly_minutes(t.calls).agg(F.sum("total_minutes")).first()[0]
    want = sum(x for _, _, x in rows if x is not None and x == x)
    assert abs(got - want) < 1e-6
    groups = {(u, d[:7] if d and d != "bad" else None) for u, d, _ in rows}
    assert monthly_minutes(t.calls).count() == len(groups)
