"""Comparisons of variations on a small made-up world worked out by hand, and how often its logs are read."""

from __future__ import annotations

import math
import random
from collections import Counter
from statistics import NormalDist, fmean, variance

import pytest

from cohortflow.plans import comparison_jobs as C
from cohortflow.plans import jobs, pipeline
from tests.worlds import build, ts


@pytest.fixture(scope="module")
def folder(spark):
    """People 1 and 2 see variation 1, people 3 and 4 variation 2, all on 5 April at 10:00."""
    def bought(who, sub, *events, **more):
        return [dict(datetime=ts(2026, *when), event=kind, unified_id=who, subscription_id=sub, **more) for kind, *when in events]

    exposed = [dict(datetime=ts(2026, 4, 5, 10), unified_id=i, experiment_variations=[1 + (i > 2)]) for i in (1, 2, 3, 4)]
    taps = [dict(datetime=ts(2026, 4, d, 9 if d != 5 else 11), unified_id=i, event="Purchase Tap") for i, d in ((1, 5), (2, 4), (3, 6), (4, 7))]
    billing = [
        *bought(1, "a1", ("Subscribed", 4, 1), ("Charged", 4, 2), ("Charged", 4, 2), ("Canceled", 4, 10)),
        *bought(1, "n1", ("Subscribed", 4, 6), ("Charged", 4, 6), product_id="new"),
        *bought(2, "a2", ("Subscribed", 4, 1), ("Charged", 4, 1), ("Charged", 5, 1)),
        *bought(3, "a3", ("Subscribed", 4, 1), ("Charged", 4, 1), ("Canceled", 4, 3)),
        *bought(3, "o3", ("Subscribed", 4, 9), product_id="other"),
        *bought(4, None, ("Subscribed", 4, 2), ("Charged", 4, 2), ("Charged", 4, 6)),
        *bought(4, "n4", ("Subscribed", 4, 6), product_id="new"),
        *bought(4, "", ("Subscribed", 4, 7, 8), ("Charged", 4, 7, 8), ("Refunded", 4, 8), product_id="new")]
    return build(spark, {"experiments": [dict(configuration="segments: {'all': {}, 'paid': {'swf': 'usd_price > 0'}}")], "experiment_windows": [dict()],
                         "app_events": exposed + taps, "subscription_events": billing})


def found(df, *columns):
    rows = df.collect()
    assert {r.segment for r in rows} == {"all", "paid"} and {(r.exp_id, r.client) for r in rows} == {(7001, "NXT_IOS")}
    one, other = ([tuple(r[c] for c in columns) for r in rows if r.segment == s] for s in ("all", "paid"))
    assert Counter(one) == Counter(other)
    return sorted(one)


def test_active_subscription_churn(spark, folder):
    got = found(C.active_subscription_churn(spark, folder), "variation", "active", "canceled", "charged", "cancel_pvalue", "charge_pvalue")
    p = 2 * NormalDist().cdf(-0.5 / math.sqrt(0.125))
    assert got[0] == (1, 2, 1, 1, None, None) and got[1] == (2, 1, 0, 1, pytest.approx(p), pytest.approx(p))


def test_subscription_product_mix(spark, folder):
    got = found(C.subscription_product_mix(spark, folder), "variation", "product_id", "subscriptions", "people", "revenue", "share")
    assert got == [(1, "new", 1, 1, 7.0, 100.0), (2, "new", 2, 1, 0.0, pytest.approx(200 / 3)), (2, "other", 1, 1, 0.0, pytest.approx(100 / 3))]


def test_experiment_funnel(spark, folder):
    got = found(C.experiment_funnel(spark, folder), "variation", "step", "people", "share", "pvalue")
    assert [r[2] for r in got] == [2, 2, 1, 1, 1, 2, 2, 2, 1, 0] and [r[3] for r in got] == [r[2] / 2 for r in got]
    assert all(r[4] is None for r in got[:7]) and got[7][4] == pytest.approx(2 * NormalDist().cdf(-0.5 / math.sqrt(0.125)))


def test_adjusted_revenue(spark, folder):
    got = found(C.experiment_adjusted_revenue(spark, folder), "variation", "people", "revenue_mean", "adjusted_mean")
    assert got == [(1, 2, 3.5, 3.5), (2, 2, 0.0, 0.0)]  # everyone spent 10 before, a repeated charge counts once


@pytest.mark.parametrize("constant", [False, True])
def test_adjusted_means(spark, constant):
    rng = random.Random(3)
    rows = [(1, "c", "s", v, x := 0.1 if constant else rng.uniform(0, 9), 2 * x + rng.random() + v) for v in (1, 2, 2, 1, 1, 2, 2) for _ in range(9)]
    rows += [(1, "c", "s", 3, 0.1, 1.0), (2, "c", "s", 2, 0.1, 1.0)]
    got = {(r.exp_id, r.variation): r for r in C.adjusted_means(spark.createDataFrame(
        rows, "exp_id bigint, client string, segment string, variation int, x double, y double")).collect()}
    one = [r for r in rows if r[0] == 1]
    mx, my = fmean(r[4] for r in one), fmean(r[5] for r in one)
    theta = 0 if constant else sum((r[4] - mx) * (r[5] - my) for r in one) / sum((r[4] - mx) ** 2 for r in one)
    z = {v: [r[5] - theta * (r[4] - mx) for r in one if r[3] == v] for v in (1, 2, 3)}
    assert all(got[1, v].adjusted_mean == pytest.approx(fmean(z[v])) for v in z)
    se = math.sqrt(sum(variance(z[v]) / len(z[v]) for v in (1, 2)))
    assert got[1, 2].adjusted_pvalue == pytest.approx(2 * NormalDist().cdf(-abs(fmean(z[2]) - fmean(z[1])) / se), abs=1e-12)
    assert [got[k].pvalue for k in ((1, 1), (1, 3), (2, 2))] == [None] * 3


def test_each_log_is_read_once(spark, folder, monkeypatch):
    """Over all that the daily measures of several predicates store, every log has one scan."""
    plans, store = [], pipeline.materialize
    monkeypatch.setattr(pipeline, "materialize", lambda df, name="stage": plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df, name))
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        jobs.all_scopes_daily_metrics(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert {t: sum(p.count(f"/{t}.parquet]") for p in plans) for t in ("app_events", "subscription_events")} == {"app_events": 1, "subscription_events": 1}
