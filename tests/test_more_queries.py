"""Approximate members against exact counts, cross-device credit, web-to-app links, result scaling."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.significance import significance_table
from cohortflow.plans import jobs, reports
from tests.worlds import build, epoch, ts

E = 7001


def test_members_approx_within_tolerance(spark, sf001):
    approx = jobs.daily_members_approx(spark, sf001)
    enr = (jobs.all_scopes_enrolment(spark, sf001).where(F.col("client") != "NX_WEB")
           .withColumn("dt", F.to_date(F.timestamp_seconds("exp_start_dt"))))
    exact = enr.groupBy("exp_id", "client", "segment", "dt", "variation").agg(
        F.count_distinct("unified_id").alias("n"), F.count(F.lit(1)).alias("rows"))
    joined = exact.join(approx, ["exp_id", "client", "segment", "dt", "variation"], "full").collect()
    assert joined and all(r.n is not None and r.members_approx is not None for r in joined)
    ok = [abs(r.members_approx - r.n) <= max(2, 0.03 * r.n) and r.members_approx <= r.rows for r in joined]
    assert sum(ok) >= 0.99 * len(ok)


def test_cross_device_credit(spark):
    # Made-up people: person 1 enrols with account 50; account 50 also subscribed as person 2.
    folder = build(spark, {
        "experiments": [{}], "experiment_windows": [{}],
        "app_events": [dict(unified_id=1, payment_account_id=50, datetime=ts(2026, 4, 2, 10)),
                       dict(unified_id=3, payment_account_id=0, datetime=ts(2026, 4, 2, 11))],
        "subscription_events": [
            dict(event="Subscribed", subscription_id="x", unified_id=2, payment_account_id=50,
                 datetime=ts(2026, 4, 3, 9), datetime_next_billing=ts(2026, 5, 3, 9)),
            dict(event="Charged", subscription_id="x", unified_id=2, payment_account_id=50,
                 datetime=ts(2026, 4, 3, 9), usd_price=10.0),
            dict(event="Subscribed", subscription_id="y", unified_id=1, payment_account_id=50,
                 datetime=ts(2026, 4, 3, 9)),
        ]})
    rows = jobs.cross_device_metrics(spark, folder, exp_id=E, client="NXT_IOS").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.members, r.install_cnt, r.subscriber_cnt, r.buyer_cnt, r.access_instant_cnt) == (1, 1, 1, 1, 1)
    assert r.revenue == pytest.approx(7.0)
    direct = {x.variation: x for x in jobs.daily_metrics(spark, folder, exp_id=E, client="NXT_IOS").collect()}
    assert direct[1].members == 2 and direct[1].subscriber_cnt == 1 and direct[1].revenue == 0.0
    merged = jobs.merge_populations(spark, folder, exp_id=E, client="NXT_IOS").collect()[0]
    assert merged.members == 2 and merged.subscriber_cnt == 2 and merged.revenue == pytest.approx(7.0)


def test_web_to_app_link(spark):
    # Made-up mobile-web enrolee with account 77, later active in the app as person 9.
    folder = build(spark, {
        "experiments": [dict(clients="NX_WEB")], "experiment_windows": [{}],
        "web_events": [dict(unified_id=1, datetime=ts(2026, 4, 2, 9), event="App Install", item_id=77, platform=2,
                            experiment_variations=[2]),
                       dict(unified_id=1, datetime=ts(2026, 4, 2, 10), platform=2, experiment_variations=[2])],
        "app_events": [dict(unified_id=9, payment_account_id=77, datetime=ts(2026, 4, 5, 8), event="Screen View",
                            country=None),
                       dict(unified_id=9, payment_account_id=77, datetime=ts(2026, 4, 5, 8), event="Screen View",
                            country="DE"),
                       dict(unified_id=8, payment_account_id=78, datetime=ts(2026, 4, 5, 8))]})
    rows = jobs.web_to_app_link(spark, folder, exp_id=E).collect()
    assert [(r.unified_id, r.variation, r.exp_start_dt, r.country) for r in rows] == [(9, 2, epoch(2026, 4, 5, 8), None)]


def test_significance_table_scaling(spark):
    cum = spark.createDataFrame(
        [(dt.date(2026, 4, 1), 1, 100, 10, 5), (dt.date(2026, 4, 1), 2, 100, 20, 5), (dt.date(2026, 4, 1), 3, 50, 0, 0),
         (dt.date(2026, 4, 2), 2, 10, 1, 1)],
        "dt date, variation int, members long, subscriber_cnt long, buyer_cnt long")
    rows = {(r.dt.day, r.metric, r.test_variation): r for r in significance_table(cum, "NXT_IOS").collect()}
    assert (2, "subscriber conversion", 2) not in rows            # no control on that date
    r = rows[(1, "subscriber conversion", 2)]
    assert r.variation_pair == "1 vs 2" and r.mean_0 == pytest.approx(10.0) and r.mean_1 == pytest.approx(20.0)
    assert r.lift == pytest.approx(100.0) and r.percentage == "True" and r.distribution == "bernoulli"
    assert r.ci_low < r.mean_diff < r.ci_high and 0 < r.pvalue < 0.1
    zero = rows[(1, "subscriber conversion", 3)]
    assert zero.mean_1 == 0.0 and zero.lift == pytest.approx(-100.0)


def test_experiment_report_valid_and_invalid(spark):
    # Made-up experiment 7001 (valid) and 7002 (start event 'xxx').
    folder = build(spark, {
        "experiments": [{}, dict(id=7002, experiment_event_start="xxx")],
        "experiment_windows": [{}, dict(id=7002)],
        "app_events": [dict(unified_id=u, datetime=ts(2026, 4, 2 + u % 3, 10), experiment_variations=[1 + u % 2])
                       for u in range(1, 21)],
        "subscription_events": [dict(event="Subscribed", subscription_id=f"s{u}", unified_id=u,
                                     datetime=ts(2026, 4, 6, 9)) for u in range(1, 8)]})
    rows = reports.experiment_report(spark, folder, exp_id=E).collect()
    metrics = {r.metric for r in rows}
    assert "subscriber conversion" in metrics and "install rate" not in metrics
    assert {(r.exp_id, r.client, r.segment) for r in rows} == {(E, "NXT_IOS", "Total")}
    assert reports.experiment_report(spark, folder, exp_id=7002).collect() == []


def test_daily_measures_plan_has_no_expand(spark, sf001):
    from cohortflow.operators import measures as M
    from cohortflow.plans.pipeline import single_scope_run
    run = single_scope_run(jobs.tables(spark, sf001), jobs.FLAGSHIP_EXPERIMENT, jobs.FLAGSHIP_CLIENT)
    plan = M.daily_measures(run.flags())._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan and "PythonUDF" not in plan


def test_compat_restores_original_quirks(spark):
    from cohortflow.settings import Settings
    # Made-up people: person 1 has no account and no subscription; rights 12 = pro 2, edu 1, sing 0.
    cfg = "segments: {'Sing': {'sing_rights': 'trial'}}"
    folder = build(spark, {
        "experiments": [dict(configuration=cfg)], "experiment_windows": [{}],
        "app_events": [dict(unified_id=1, payment_account_id=0, rights=12, datetime=ts(2026, 4, 2, 10))]})
    plain = jobs.daily_metrics(spark, folder, exp_id=E, client="NXT_IOS").collect()[0]
    old = jobs.daily_metrics(spark, folder, exp_id=E, client="NXT_IOS", settings=Settings(compat=True)).collect()[0]
    assert (plain.install_cnt, plain.recurrent_charge_cnt) == (0, 0)
    assert (old.install_cnt, old.recurrent_charge_cnt) == (1, 1)
    assert jobs.all_scopes_enrolment(spark, folder).count() == 0
    assert jobs.all_scopes_enrolment(spark, folder, settings=Settings(compat=True)).count() == 1


def test_approximate_distinct_option_is_close(spark, sf001):
    from cohortflow.settings import Settings
    exact = {(r.dt, r.variation): r for r in jobs.daily_metrics(spark, sf001).collect()}
    approx = {(r.dt, r.variation): r for r in
              jobs.daily_metrics(spark, sf001, settings=Settings(exact_distinct=False)).collect()}
    assert exact.keys() == approx.keys() and exact
    for k, r in exact.items():
        for m in ("members", "subscriber_cnt", "access_trial_cnt", "charge_cnt"):
            assert abs(approx[k][m] - r[m]) <= max(2, 0.05 * r[m]), (k, m)
        assert approx[k].revenue == pytest.approx(r.revenue)
