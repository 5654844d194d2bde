"""Reports that continue stored tables, users' own metrics, and what tests can detect. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.operators import significance as T
from cohortflow.plans import reports
from cohortflow.sinks import storage as ST
from cohortflow.sinks.runs import ContinuedTables
from tests.worlds import build, epoch, ts

RESULT_KEY = ["exp_id", "client", "segment", "dt", "metric", "test_variation"]


def world(spark) -> str:
    """Three experiments with one person a variation and day; their configurations change in May."""
    ids = [7001, 7002, 7003]
    segments = lambda *names: "segments: {%s}" % ", ".join(f"'{n}': {{}}" for n in names)
    events = [dict(datetime=ts(2026, 4, d, 5), unified_id=d * 10 + v, experiment_ids=ids, experiment_variations=[v] * 3)
              for d in (2, 29) for v in (1, 2)]
    events += [dict(datetime=ts(2026, 5, 3), unified_id=500 + v, experiment_ids=[7001], experiment_variations=[v]) for v in (1, 2)]
    ends = {7001: 0, 7002: epoch(2026, 5, 20), 7003: epoch(2026, 4, 20)}  # 7003 is due in May, not in June
    edits = {7001: "segments: {'a': {}, 'b': {'uwf': 'auth ='}, 'new': {}}", 7002: "segments: {'a': {'uwf': 'auth = 9'}}"}
    return build(spark, {
        "experiments": [dict(id=i, status=0 if ends[i] else 1, date_end=ends[i], configuration=segments("a", "b", "gone")) for i in ids],
        "experiment_windows": [dict(id=i, date_end=ends[i]) for i in ids], "app_events": events,
        "configuration_edits": [dict(edit_id=i, exp_id=i, edited_at=ts(2026, 5, 10), configuration=text) for i, text in edits.items()]})


def test_runs_continue_one_table(spark):
    folder, target = world(spark), ST.new_run_dir(spark, "test-history")
    may, june = S.utc(2026, 5, 1), S.utc(2026, 6, 1)
    first = reports.experiment_results_history(spark, folder, (may,), target=target).collect()
    then = reports.experiment_results_history(spark, folder, (june,), target=target).collect()
    rows = lambda found, *scope: sorted(tuple(r) for r in found if (r.exp_id, r.segment) == scope)
    for scope in [(7001, "b"), (7001, "gone"), (7002, "b"), (7002, "gone"), (7003, "a"), (7003, "b"), (7003, "gone")]:
        assert rows(then, *scope) == rows(first, *scope) != [], scope  # rejected, no longer configured or no longer due
    assert {r.month for r in first} == {"202604"} and {r.month for r in then if r.segment == "new"} == {"202604", "202605"}
    assert {r.dt for r in then if (r.exp_id, r.segment) == (7001, "a")} >= {dt.date(2026, 5, 3)}
    assert rows(first, 7002, "a") and not rows(then, 7002, "a")  # a run without rows replaces the old ones too
    assert len({tuple(r[c] for c in RESULT_KEY) for r in then}) == len(then)
    again = reports.experiment_results_history(spark, folder, (june,), target=target)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, then))
    other = spark.newSession()
    assert sorted(map(tuple, reports.read_results(other, target).collect())) == sorted(map(tuple, then))
    rejects = spark.read.parquet(f"{target}/rejects").where("client is not null").select("exp_id", "segment", "option").distinct()
    assert [tuple(r) for r in rejects.collect()] == [(7001, "b", "uwf")]
    months = {(r.exp_id, r.segment, r.month) for r in reports.read_statistics(spark, target).collect()}
    assert {(e, s, m) for e, s, m in months if s != "new"} >= {(7003, "a", "202604"), (7001, "a", "202605")}


def test_an_unfinished_run_changes_nothing(spark):
    store = ContinuedTables(spark, ST.new_run_dir(spark, "test-runs"))
    schema = spark.createDataFrame([], "exp_id bigint, client string, segment string, dt date, v int").schema
    rows = lambda v, *segments: spark.createDataFrame([(1, "c", s, dt.date(2026, 4, 1), v) for s in segments], schema)
    assert store.read("t", schema).count() == 0
    for v, commit in ((1, True), (2, False), (3, True)):
        run = store.new_run()
        store.write(run, "t", rows(v, "x", "") if v < 3 else rows(v, "x"))
        if commit:
            store.commit(run, [(1, "c", "x")] + ([(1, "c", "")] if v == 1 else []))
    assert {(r.segment, r.v) for r in store.read("t", schema).collect()} == {("x", 3), ("", 1)}
    run = store.new_run()
    store.commit(run, [(1, "c", ""), (1, "c", "x")])
    assert store.read("t", schema).count() == 0 and store.superseded_runs().count() == 2


def test_report_of_an_invalid_experiment_is_empty_and_typed(spark):
    folder = build(spark, {"experiments": [dict(experiment_event_start="xxx")], "experiment_windows": [dict()]})
    report = reports.experiment_report(spark, folder, 7001, target=(root := ST.new_run_dir(spark, "test-report")))
    assert report.count() == 0 and "void" not in dict(report.dtypes).values()
    assert [(r.exp_id, r.reason) for r in spark.read.parquet(f"{root}/rejects").collect()] == [(7001, "invalid_start_event")]


def test_batch_equals_single_reports_and_keeps_enrolments(spark):
    folder, root = world(spark), ST.new_run_dir(spark, "test-batch")
    may = S.DEFAULTS.with_(as_of=S.utc(2026, 5, 1))
    batch = reports.experiment_batch(spark, folder, settings=may, target=root)
    alone = [tuple(r) for i in (7001, 7002, 7003) for r in reports.experiment_report(spark, folder, i, may).collect()]
    assert sorted(map(tuple, batch.collect())) == sorted(alone) != []
    stored = spark.read.parquet(f"{root}/enrolments")
    before = stored.count()
    reports.experiment_batch(spark, folder, settings=S.DEFAULTS, target=root)
    people = spark.read.parquet(f"{root}/enrolments").groupBy("exp_id", "client", "segment", "unified_id").count()
    assert people.count() > before > 0 and people.where("count > 1").count() == 0


def test_own_metrics_and_control(spark):
    folder, root = world(spark), ST.new_run_dir(spark, "test-metrics")
    found = reports.custom_metric_catalog(spark, folder, settings=S.DEFAULTS.with_(control_variation=2), target=root).collect()
    assert {r.metric for r in found} == {"lifetime ARPU", "upgrade rate", "one-time owners"}  # nothing was charged for churn
    assert {(r.control_variation, r.test_variation, r.variation_pair) for r in found} == {(2, 1, "2 vs 1")}
    reasons = {r.metric: r.reason for r in spark.read.parquet(f"{root}/metric_rejects").collect()}
    assert reasons.keys() == {"donors", "plain revenue"} and "donor_cnt" in reasons["donors"]


def test_unusable_definitions(spark):
    ok = ("ok", "revenue", "members", "arpu_var", "bernoulli", None, ["NX_WEB"])
    rows = [ok, ("ok", "revenue", "members", "arpu_var", None, False, None), (None, "revenue", "members", "arpu_var", None, False, None),
            ("none", None, "members", None, "bernoulli", True, None), ("case", "Revenue", "members", None, "bernoulli", True, None),
            ("empty", "revenue", "members", "", "", True, None), ("nobody", "revenue", "members", "", "bernoulli", True, [])]
    metrics, unusable = T.compile_metrics(spark.createDataFrame(rows, T.DEFINITIONS), ["revenue", "members", "arpu_var"])
    assert [(m.name, m.variance, m.distribution, m.clients) for m in metrics] == [("ok", "arpu_var", "", ("NX_WEB",)), ("nobody", None, "bernoulli", ())]
    assert [name for name, _ in unusable] == ["ok", None, "none", "case", "empty"]
    assert T.compile_metrics(spark.createDataFrame([], T.DEFINITIONS), []) == ([], [])


def results(spark, tests):
    rows = [(1, "c", "s", dt.date(2026, 4, day), f"m{i}", 2, *values) for i, (day, *values) in enumerate(tests)]
    return spark.createDataFrame(rows, "exp_id bigint, client string, segment string, dt date, metric string, test_variation int, "
                                       "mean_0 double, lift double, ci_low double, ci_high double, pvalue double")


def test_detectable_effects(spark):
    found = results(spark, [(2, 10.0, 1.0, -1.0, 3.0, 0.1), (2, 0.0, 0.0, -1.0, 3.0, 0.1), (2, -10.0, 1.0, None, None, None)])
    older = found.withColumn("dt", F.date_sub("dt", 1)).withColumn("mean_0", F.lit(99.0))
    a, b, c = T.detectable_effects(found.union(older)).orderBy("metric").collect()
    assert (a.mde, a.mde_lift, a.data_factor) == pytest.approx((2.858813, 28.58813, 32.69125), rel=1e-6)
    assert b.mde == pytest.approx(2.858813, rel=1e-6) and (b.mde_lift, b.data_factor) == (None, None)
    assert (c.dt, c.lift, c.mde, c.mde_lift, c.data_factor) == (dt.date(2026, 4, 2), 1.0, None, None, None)


def test_findings(spark):
    pvalues = [0.5, 0.01, 0.033, 0.03, None]
    found = T.findings(results(spark, [(2, 1.0, 1.0, 0.0, 0.0, p) for p in pvalues])).orderBy("metric").collect()
    assert [r.qvalue for r in found][:4] == pytest.approx([0.5, 0.04, 0.044, 0.044]) and found[4].qvalue is None
    assert [r.finding for r in found] == [False, True, True, True, False]
    tied = T.findings(results(spark, [(2, 1.0, 1.0, 0.0, 0.0, p) for p in (0.02, 0.02, 0.9)])).collect()
    assert sorted(r.qvalue for r in tied) == pytest.approx([0.03, 0.03, 0.9])
