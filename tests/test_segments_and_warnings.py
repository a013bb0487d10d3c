"""Segments and churn warnings on subscribers made up for these tests."""

import numpy as np
import pytest

from tariffscope.operators.behavior import BEHAVIOR_TYPES, FEATURES
from tariffscope.plans.modeling import churn_warnings, segment_report
from tests.test_customer_reports import tables

BEHAVIOR = ", ".join(f"{c} {t}" for c, t in BEHAVIOR_TYPES.items())


def test_segments_follow_usage(spark, tmp_path):
    rng = np.random.default_rng(5)
    made = [(i, int(100 * (i % 3) + rng.integers(0, 5)), float(200 * (i % 3)), 7, float(1000 - 300 * (i % 3)), i % 2) for i in range(90)]
    made += [made[0], (100, None, 1.0, 1, 1.0, 1), (101, 1, float("nan"), 1, 1.0, 1)]
    report = segment_report(spark.createDataFrame(made, BEHAVIOR), str(tmp_path / "three"), k=3)
    found = dict(report.segments.collect())
    assert len(found) == 92 and found[100] is None and found[101] is None
    assert all(found[i] == 3 - i % 3 for i in range(90))  # those with the least data come first
    profile = {r["segment"]: r for r in report.profile.collect()}
    assert [profile[s]["subscribers"] for s in (1, 2, 3)] == [30, 30, 30]
    assert profile[1]["mean_mb_used"] == 400.0 and profile[1]["premium_share"] == 0.5


def test_few_usages_are_segments_of_their_own(spark, tmp_path):
    made = [(i, 1, 1.0, 1, [5.0, 9.0, 0.0, -0.0][i % 4], 0) for i in range(8)]
    assert dict(segment_report(spark.createDataFrame(made, BEHAVIOR), str(tmp_path / "few")).segments.collect()) == {
        0: 2, 4: 2, 1: 3, 5: 3, 2: 1, 3: 1, 6: 1, 7: 1}
    assert segment_report(spark.createDataFrame([], BEHAVIOR), str(tmp_path / "none")).segments.collect() == []


def test_segments_are_close_to_the_best(spark, sf001, tmp_path):
    behavior = spark.read.parquet(f"{sf001}/users_behavior.parquet").dropDuplicates(["user_id"])
    found = dict(segment_report(behavior, str(tmp_path / "all")).segments.collect())
    rows = [r for r in behavior.collect() if found[r["user_id"]] is not None]
    x = np.array([[float(r[c]) for c in FEATURES] for r in rows])
    x = (x - x.mean(0)) / x.std(0)
    segment = np.array([found[r["user_id"]] for r in rows])
    centre = np.array([x[segment == s].mean(0) for s in range(1, 6)])
    away = ((x[:, None] - centre) ** 2).sum(2)
    assert (away.argmin(1) + 1 != segment).mean() <= 0.01

    def clustered(rng):
        c = x[rng.choice(len(x), 5, replace=False)]
        for _ in range(60):
            near = ((x[:, None] - c) ** 2).sum(2).argmin(1)
            c = np.array([x[near == s].mean(0) if (near == s).any() else c[s] for s in range(5)])
        return ((x[:, None] - c) ** 2).sum(2).min(1).sum()

    best = min(clustered(np.random.default_rng(s)) for s in range(100))
    assert away[np.arange(len(x)), segment - 1].sum() <= 1.05 * best


def _calls(user, months, days=range(1, 29, 3)):
    return [(f"{user}-{m}-{d}", user, f"2018-{m:02}-{d:02}", 1.0) for m in months for d in days]


def test_warnings_name_those_who_fade_out(spark):
    # Those who leave call on the first days of their last month only.
    calls = [c for u in range(40) for c in _calls(u, range(1, 10))]
    for u in range(40, 80):
        end = 2 + u % 8
        calls += _calls(u, range(1, end)) + _calls(u, [end], [1, 2, 3])
    found = {(r["user_id"], r["month"]): r for r in churn_warnings(tables(spark, calls=calls)).collect()}
    assert {m for _, m in found} == {"2018-07", "2018-08", "2018-09"}
    gone = [r["probability"] for r in found.values() if r["churned"] == 1]
    stayed = [r["probability"] for r in found.values() if r["churned"] == 0]
    assert gone and min(gone) > max(stayed)
    latest = sorted((r for (_, m), r in found.items() if m == "2018-09"), key=lambda r: r["warning_rank"])
    assert [r["warning_rank"] for r in latest] == list(range(1, len(latest) + 1)) and all(r["churned"] is None for r in latest)
    assert {r["user_id"] for r in latest[:5]} == {u for u in range(40, 80) if u % 8 == 7}
    assert [(-r["probability"], r["user_id"]) for r in latest] == sorted((-r["probability"], r["user_id"]) for r in latest)
    assert all(r["warning_rank"] is None for (_, m), r in found.items() if m != "2018-09")


def test_later_records_change_no_earlier_score(spark):
    calls = [c for u in range(12) for c in _calls(u, range(1, 3 + u % 5))] + _calls(50, range(1, 8))
    before = {(r["user_id"], r["month"]): r["probability"] for r in churn_warnings(tables(spark, calls=calls)).collect()}
    more = calls + _calls(3, [7], range(1, 20))
    after = {(r["user_id"], r["month"]): r["probability"] for r in churn_warnings(tables(spark, calls=more)).collect()}
    assert all(after[k] == pytest.approx(p) for k, p in before.items() if k[1] < "2018-07")


@pytest.mark.parametrize("months, expected", [([1, 2, 3], None), ([1, 2, 3, 4, 5], 0.0), ([], None)])
def test_warnings_without_two_outcomes(spark, months, expected):
    found = churn_warnings(tables(spark, calls=_calls(1, months))).collect()
    assert len(found) == min(3, len(months)) and all(r["probability"] == expected for r in found)
