"""Subscription folds on made-up billing events: lifecycles, revenues, charge history, variants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.operators import subscriptions as SUB
from cohortflow.plans import jobs
from cohortflow.plans.pipeline import Run
from cohortflow.plans.scopes import Scope, ScopePlan
from cohortflow.sources.tables import Tables
from tests.worlds import build, epoch, ts


def _sub(event, when, **kw):
    return dict(event=event, datetime=when, **kw)


def test_lifetime_revenue_ios_first_year_and_same_day_charges(spark):
    folder = build(spark, {"subscription_events": [
        _sub("Subscribed", ts(2026, 1, 10, 8), platform="NXT_IOS"),
        _sub("Charged", ts(2026, 1, 10, 8), usd_price=10.0),
        _sub("Charged", ts(2026, 1, 10, 9), usd_price=10.0),          # same day: dropped
        _sub("Charged", ts(2027, 1, 10, 8), usd_price=10.0),          # a year later: 0.85
        _sub("Subscribed", ts(2026, 2, 1), subscription_id=None, platform="NXT_ANDROID"),
        _sub("Charged", ts(2026, 2, 1), subscription_id=None, usd_price=4.0),
    ]})
    got = {r.subscription_id: r.lifetime_revenue for r in jobs.lifetime_revenue(spark, folder).collect()}
    assert got["s1"] == pytest.approx(15.5)
    assert got[None] == pytest.approx(3.4)


def test_fold_defaults_and_revenues(spark):
    folder = build(spark, {"subscription_events": [
        _sub("Charged", ts(2026, 3, 2), subscription_id="s2", usd_price=5.0, platform="NX_WEB"),   # no Subscribed
        _sub("Subscribed", ts(2026, 3, 1), subscription_id="s3", platform="nxt_android", trial=7,
             datetime_next_billing=ts(2026, 3, 8)),
        _sub("Refunded", ts(2026, 3, 9), subscription_id="s3", product_id="app.nx.pro.intro.1year", usd_price=39.99),
        _sub("Charged", ts(2026, 3, 8), subscription_id="s3", usd_price=float("nan")),
        _sub("Crossgrade", ts(2026, 3, 10), subscription_id="s3", param_keys=["usd_refund"], param_values=["-1.5"]),
        _sub("Billing Issue", ts(2026, 3, 1), subscription_id="s4"),
    ]})
    net = {r.subscription_id: r for r in jobs.net_revenue(spark, folder).collect()}
    assert set(net) == {"s2", "s3"}
    assert net["s2"].platform == "" and net["s2"].revenue == 5.0
    assert str(net["s3"].revenue) == "nan"
    assert net["s3"].refund_revenue == pytest.approx(19.99 * 0.85)
    otp = {r.subscription_id: r.is_otp for r in jobs.one_time_purchase_flag(spark, folder).collect()}
    assert otp == {"s2": 1, "s3": 0}
    up = {r.subscription_id: (r.upgrade_dt, r.upgrade_revenue) for r in jobs.upgrade_credit(spark, folder).collect()}
    assert up == {"s3": (epoch(2026, 3, 10), 1.5)}


def test_variant_suffix_fold_equals_one_scan_per_variant(spark):
    """Several look-back starts at once give what one scan per start gives."""
    events = [
        _sub("Subscribed", ts(2026, 3, 1), subscription_id="a", datetime_next_billing=ts(2026, 3, 8), trial=7),
        _sub("Charged", ts(2026, 3, 8), subscription_id="a", usd_price=3.0),
        _sub("Subscribed", ts(2026, 3, 20), subscription_id="a", platform="NXT_ANDROID"),   # re-subscribed later
        _sub("Charged", ts(2026, 3, 21), subscription_id="a", usd_price=7.0),
        _sub("Charged", ts(2026, 3, 21, 0, 0, 1), subscription_id="a", usd_price=7.0),
        _sub("Subscribed", ts(2026, 3, 5), subscription_id="b", unified_id=2),
        _sub("Canceled", ts(2026, 3, 25), subscription_id="b", unified_id=2),
        _sub("Subscribed", ts(2026, 3, 10), subscription_id="c", unified_id=3, funnel_source="email_winback"),
    ]
    folder = build(spark, {"subscription_events": events})
    t = Tables(spark, folder)
    starts = [dt.date(2026, 3, 16), dt.date(2026, 3, 2), dt.date(2026, 3, 21), dt.date(2026, 2, 1)]
    scopes = [Scope(9000 + i, "NXT_IOS", "Total", "Paywall View", 0, 1, d, dt.date(2026, 3, 31), {})
              for i, d in enumerate(starts)]
    plan = ScopePlan.compile(scopes, lookback_days=15)
    together = Run(t, plan).subscription_facts().collect()
    got = {(r.variant_id, r.subscription_id): r for r in together}
    for vid, lower, upper, _, _ in plan.variants:
        scan = SUB.lifecycle_events(t.subscription_events).where(F.col("date") >= F.lit(lower))
        alone = SUB.subscription_facts(scan, F.lit(lower), F.lit(upper)).collect()
        want = {r.subscription_id: r for r in alone}
        have = {k[1]: v for k, v in got.items() if k[0] == vid}
        assert set(have) == set(want), (lower, set(have), set(want))
        for sid, row in want.items():
            for c in SUB.FACT_COLUMNS:
                a, b = have[sid][c], row[c]
                assert (a == b) or (isinstance(a, float) and a == pytest.approx(b)), (lower, sid, c, a, b)


def test_bucketed_charge_dedup_equals_sequential_rule(spark):
    """Random charges (made up) around hour and day edges, checked against a plain Python loop."""
    import random
    rng = random.Random(7)
    rows = []
    for key in ["a", "b", None]:
        t = dt.datetime(2026, 3, 1, 22, 0, tzinfo=dt.timezone.utc)
        for _ in range(60):
            t += dt.timedelta(minutes=rng.choice([0, 1, 7, 45, 61, 180]))
            late = rng.random() < 0.2
            date = (t + dt.timedelta(days=1)).date() if late else t.date()
            rows.append((key, "p", date, t, rng.choice([1.0, 2.0])))
    df = spark.createDataFrame(rows, "subscription_id string, product_code string, date date, datetime timestamp, "
                                     "price double")
    got = sorted((r.subscription_id or "", r.datetime, r.price, r.date)
                 for r in SUB.dedup_charges(df, ["subscription_id", "product_code"]).collect())
    want = []
    for key in ["a", "b", None]:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[3], r[4], r[2]))
        prev = None
        for r in seq:
            if prev is None or prev != r[2]:
                want.append((key or "", r[3].replace(tzinfo=None), r[4], r[2]))
            prev = r[2]
    assert got == sorted(want)


def test_null_and_empty_subscription_ids_are_two_subscriptions(spark):
    folder = build(spark, {
        "experiments": [{}], "experiment_windows": [{}],
        "app_events": [dict(unified_id=1, datetime=ts(2026, 4, 2, 10)), dict(unified_id=2, datetime=ts(2026, 4, 2, 11))],
        "subscription_events": [
            _sub("Subscribed", ts(2026, 4, 3), subscription_id=None, trial=7),
            _sub("Subscribed", ts(2026, 4, 3), subscription_id="", trial=7),
        ]})
    rows = jobs.attribute_subscriptions(spark, folder, exp_id=7001, client="NXT_IOS").collect()
    got = {(r.unified_id, r.subscription_id, r.product_code, r.subscribed_dt) for r in rows}
    assert got == {(1, None, "p", epoch(2026, 4, 3)), (1, "", "p", epoch(2026, 4, 3)), (2, "", "", 0)}
    day = jobs.daily_metrics(spark, folder, exp_id=7001, client="NXT_IOS").collect()
    assert [(r.members, r.access_trial_cnt, r.trial_subscriber_cnt) for r in day] == [(2, 2, 1)]


def test_subscription_from_before_the_look_back_is_not_attributed(spark):
    """The first one was stored weeks after it happened, so its partition date alone passes the scan."""
    folder = build(spark, {
        "experiments": [{}], "experiment_windows": [{}],
        "app_events": [dict(unified_id=1, datetime=ts(2026, 4, 2, 10))],
        "subscription_events": [
            _sub("Subscribed", ts(2026, 3, 1), subscription_id="late", date=dt.date(2026, 4, 1)),
            _sub("Subscribed", ts(2026, 3, 17), subscription_id="first day"),
        ]})
    rows = jobs.attribute_subscriptions(spark, folder, exp_id=7001, client="NXT_IOS").collect()
    facts = jobs.subscription_facts(spark, folder, exp_id=7001).collect()
    assert [r.subscription_id for r in rows] == [r.subscription_id for r in facts] == ["first day"]


def test_renewals(spark):
    """Made-up subscriptions: month ends, one charge a date, a tie at the start, and kinds that don't count."""
    def sub(name, *charges, **kw):
        first = dict(subscription_id=name, datetime=ts(2026, *charges[0]), **kw)
        return [first] + [dict(subscription_id=name, event="Charged", datetime=ts(2026, *c)) for c in charges]

    rows = [*sub("a", (1, 31), (2, 28), (2, 28, 5), (3, 31)), *sub("b", (1, 30)), *sub("c", (1, 5), (4, 5), duration_count=3),
            *sub("otp", (1, 5), duration_count=0, service_name=""), *sub("", (1, 5)), *sub(None, (1, 5)),
            *sub("zero", (1, 5), duration_count=0), dict(subscription_id="free", datetime=ts(2026, 1, 5)),
            dict(subscription_id="old", event="Charged", datetime=ts(2026, 1, 5)), *sub("new", (4, 29)), *sub("later", (5, 2)),
            dict(subscription_id="b", datetime=ts(2026, 1, 30), duration_count=6, platform="NXT_IOS", trial=-1)]
    folder = build(spark, {"subscription_events": rows})
    got = sorted(tuple(r) for r in jobs.subscription_retention(spark, folder, S.DEFAULTS.with_(as_of=S.utc(2026, 4, 30))).collect())
    month = dt.date(2026, 1, 1)
    assert got == [(month, "NXT_IOS", 1, 1, 2, 1, 0.5), (month, "NXT_IOS", 1, 2, 2, 1, 0.5), (month, "NXT_IOS", 3, 1, 1, 1, 1.0)]
