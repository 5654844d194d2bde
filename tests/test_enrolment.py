"""Enrolment rules on made-up exposures: first day wins, ties across variations, segments per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortflow.operators import enrolment
from cohortflow.plans import jobs
from tests.worlds import build, epoch, ts

E, C = 7001, "NXT_IOS"


def _ev(uid, when, var=1, **kw):
    return dict(unified_id=uid, datetime=when, experiment_variations=[var], **kw)


def test_first_day_and_variation_ties(spark):
    folder = build(spark, {
        "experiments": [{}], "experiment_windows": [{}],
        "app_events": [
            _ev(1, ts(2026, 4, 2, 10), 1), _ev(1, ts(2026, 4, 2, 11), 2),      # two variations on day one
            _ev(1, ts(2026, 4, 3, 9), 1),                                       # later day adds nothing
            _ev(2, ts(2026, 4, 2, 10), 1), _ev(2, ts(2026, 4, 5, 10), 2),      # other variation later: ignored
            _ev(3, ts(2026, 4, 2, 10), 0),                                      # variation 0: not assigned
            _ev(4, ts(2026, 4, 2, 10), 1, event="paywall view"),               # other case: not the start event
            _ev(0, ts(2026, 4, 2, 10), 1),                                      # anonymous
            _ev(5, ts(2026, 3, 31, 23, 59, 59), 1), _ev(5, ts(2026, 4, 20, 0, 0, 0), 2),  # window edges
            _ev(6, ts(2026, 4, 4, 23, 0), 1, date=ts(2026, 4, 5).date()),      # stored on the next day
            _ev(7, ts(2026, 4, 6, 8), 2), _ev(7, ts(2026, 4, 6, 8), 2),        # exact repeat
        ]})
    rows = {(r.unified_id, r.variation): r for r in jobs.enrol_first_day(spark, folder, exp_id=E, client=C).collect()}
    assert set(rows) == {(1, 1), (1, 2), (2, 1), (5, 2), (7, 2)}
    assert rows[(1, 1)].exp_start_dt == epoch(2026, 4, 2, 10)
    assert rows[(5, 2)].exp_start_dt == epoch(2026, 4, 20)


def test_segment_checked_per_day(spark):
    cfg = "segments: {'Free': {'pro_rights': 'free'}}"
    folder = build(spark, {
        "experiments": [dict(configuration=cfg)], "experiment_windows": [{}],
        "app_events": [
            _ev(1, ts(2026, 4, 2, 10), 1, rights=1),    # trial on day one: rejected
            _ev(1, ts(2026, 4, 3, 10), 1, rights=4),    # expired trial on day two: enrols
            _ev(2, ts(2026, 4, 2, 10), 1, rights=2),    # paid: never enrols
        ]})
    rows = jobs.all_scopes_enrolment(spark, folder).collect()
    assert [(r.segment, r.unified_id, r.exp_start_dt) for r in rows] == [("Free", 1, epoch(2026, 4, 3, 10))]


def test_web_install_only_people_do_not_enrol(spark):
    folder = build(spark, {
        "experiments": [dict(clients="NX_WEB")], "experiment_windows": [{}],
        "web_events": [
            dict(unified_id=1, datetime=ts(2026, 4, 2, 9), event="App Install", item_id=555),
            dict(unified_id=1, datetime=ts(2026, 4, 2, 10)),
            dict(unified_id=2, datetime=ts(2026, 4, 2, 9), event="App Install", item_id=777),
            dict(unified_id=3, datetime=ts(2026, 4, 2, 10), platform=2),
        ]})
    rows = jobs.first_exposure_web(spark, folder, exp_id=E).collect()
    assert [(r.unified_id, r.payment_account_id, r.exp_start_dt) for r in rows] == [(1, 555, epoch(2026, 4, 2, 10))]
    mobile = jobs.first_exposure_mobile_web(spark, folder, exp_id=E).collect()
    assert [r.unified_id for r in mobile] == [3]


def test_incremental_load_equals_one_shot_and_rerun_adds_nothing(spark, sf001):
    import os
    from cohortflow.plans.pipeline import single_scope_run
    from cohortflow.sinks import storage as ST
    t = jobs.tables(spark, sf001)
    one_shot = sorted(tuple(r) for r in jobs.enrol_first_day(spark, sf001).collect())
    root = ST.new_run_dir(spark, "test-incremental")
    target = os.path.join(root, "enrolments")
    run = single_scope_run(t, jobs.FLAGSHIP_EXPERIMENT, jobs.FLAGSHIP_CLIENT)
    jobs.load_enrolments(run, target)
    first = sorted(tuple(r) for r in jobs.read_enrolments(spark, target).collect())
    jobs.load_enrolments(run, target)
    second = sorted(tuple(r) for r in jobs.read_enrolments(spark, target).collect())
    assert first == one_shot == second
    assert len(one_shot) > 0


def test_interrupted_load_resumes_to_the_same_rows(spark, sf001):
    import os
    from cohortflow.plans.pipeline import single_scope_run
    from cohortflow.sinks import storage as ST
    t = jobs.tables(spark, sf001)
    run = single_scope_run(t, jobs.FLAGSHIP_EXPERIMENT, jobs.FLAGSHIP_CLIENT)
    one_shot = sorted(tuple(r) for r in jobs.enrol_first_day(spark, sf001).collect())
    root = ST.new_run_dir(spark, "test-resume")
    target = os.path.join(root, "enrolments")
    # A load that stopped after 2026-04-01: only earlier enrolments are stored.
    cut = epoch(2026, 4, 1)
    early = jobs.enrol_first_day(spark, sf001).where(F.col("exp_start_dt") < cut) \
        .withColumn("month", ST.month_of_epoch("exp_start_dt"))
    early.write.partitionBy(*ST.SCOPE_PARTITIONS).parquet(target)
    jobs.load_enrolments(run, target)
    assert sorted(tuple(r) for r in jobs.read_enrolments(spark, target).collect()) == one_shot


def test_load_that_stops_while_it_appends_is_completed(spark, monkeypatch):
    """The window begins before the experiment's dates; a stop leaves one person of an earlier day out."""
    import os
    import pytest
    from cohortflow.plans.pipeline import single_scope_run
    from cohortflow.sinks import storage as ST
    folder = build(spark, {
        "experiments": [{}], "experiment_windows": [dict(date_start=epoch(2026, 3, 25))],
        "app_events": [_ev(1, ts(2026, 3, 28, 10)), _ev(2, ts(2026, 4, 2, 10)), _ev(3, ts(2026, 4, 2, 11)), _ev(4, ts(2026, 4, 5, 9))]})
    run = single_scope_run(jobs.tables(spark, folder), E, C)
    target = os.path.join(ST.new_run_dir(spark, "test-stop"), "enrolments")
    whole = ST.append

    def stops(df, path, partitions):
        whole(df.where("unified_id in (2, 4)"), path, partitions)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(ST, "append", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            jobs.load_enrolments(run, target)
    for _ in range(2):
        jobs.load_enrolments(run, target)
        assert sorted(r.unified_id for r in jobs.read_enrolments(spark, target).collect()) == [1, 2, 3, 4]


def test_days_due_with_and_without_experiment_dates(spark):
    def due(starts, first, last):
        enrolled = spark.createDataFrame([(s,) for s in starts], "exp_start_dt long")
        return sorted(r.dt for r in enrolment.enrolment_days_due(enrolled, first, last).collect())

    first, last = dt.date(2026, 4, 1), dt.date(2026, 4, 4)
    loaded = [epoch(2026, 4, 1, 9), epoch(2026, 4, 3), epoch(2026, 4, 3, 23, 59, 59)]
    assert due(loaded, first, last) == [dt.date(2026, 4, 2), dt.date(2026, 4, 3), last]
    assert due([], first, last) == [dt.date(2026, 4, d) for d in (1, 2, 3, 4)]
    assert due([], None, None) == []  # an experiment that is not in the catalog
