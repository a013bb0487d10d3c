"""Approximate answers stay within their stated error; split reports keep their laws."""

from pyspark.sql import functions as F

from tariffscope.plans import behavior, revenue
from tariffscope.plans.billing import billed_user_months


def test_approximate_deciles_rank_error(spark, sf001):
    values = {}
    for r in billed_user_months(spark, sf001).where(F.col("plan").isNotNull()).select("plan", "monthly_revenue").collect():
        values.setdefault(r[0], []).append(r[1])
    rows = revenue.approx_revenue_quantiles(spark, sf001).collect()
    for plan, vs in values.items():
        vs.sort()
        n = len(vs)
        got = sorted((r["q"], r["value"]) for r in rows if r["plan"] == plan)
        assert [q for q, _ in got] == [round(0.1 * k, 1) for k in range(1, 10)]
        assert all(a[1] <= b[1] for a, b in zip(got, got[1:]))
        for q, v in got:
            # Some rank of v (ties give a range) lies within 1% of n of q * n.
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_split_reports_laws(spark, sf001):
    sizes = {r["split"]: r for r in behavior.split_sizes(spark, sf001).collect()}
    total = sum(r["rows"] for r in sizes.values())
    assert set(sizes) == {"train", "validation", "test"} and all(r["features"] == 4 for r in sizes.values())
    assert abs(sizes["train"]["rows"] - 0.6 * total) <= 2
    assert abs(sizes["validation"]["rows"] - sizes["test"]["rows"]) <= 2
    shares = behavior.class_balance(spark, sf001).collect()
    per_split = {}
    for r in shares:
        per_split.setdefault(r["split"], 0.0)
        per_split[r["split"]] += r["rows"]
    assert {k: int(v) for k, v in per_split.items()} == {k: r["rows"] for k, r in sizes.items()}
    ones = [r["share"] for r in shares if r["is_ultra"] == 1]
    assert max(ones) - min(ones) <= 0.02
