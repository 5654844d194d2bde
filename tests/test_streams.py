"""Streams equal their batch twins, also when the input arrives as several files and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortflow.operators import messages as MSG
from cohortflow.plans import jobs
from cohortflow.plans import message_jobs as MJ
from cohortflow.plans import report_jobs as RJ
from cohortflow.sinks import storage as ST
from cohortflow.streaming import jobs as SJ
from tests.worlds import build, ts

TABLES = ["experiments", "experiment_windows", "app_events", "subscription_events", "raw_messages", "chat_users",
          "heartbeats"]


def _split_copy(src: str, table: str, parts: int, tables: list[str] = TABLES) -> str:
    """A data folder whose ``table`` is a folder of ``parts`` files in stored order."""
    dst = tempfile.mkdtemp(prefix="split-", dir="/tmp")
    for t in tables:
        if t != table:
            shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    folder = os.path.join(dst, f"{table}.parquet")
    os.makedirs(folder)
    step = (data.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(data.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"), coerce_timestamps="us")
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))
    return dst


def test_message_stream_equals_batch_across_files_and_restart(spark, sf001):
    split = _split_copy(sf001, "raw_messages", 4)
    key = MSG.message_key(spark)
    root = ST.new_run_dir(spark, "test-stream-messages")
    SJ.message_stream(spark, split, root, key, max_files_per_trigger=1)
    SJ.message_stream(spark, split, root, key, max_files_per_trigger=1)      # restart: nothing new
    streamed = MSG.read_log(spark.read.parquet(os.path.join(root, "messages")), key)
    batch = MJ.message_ingest(spark, sf001)
    cols = [c for c in streamed.columns if c != "created_at"]
    assert sorted(tuple(r) for r in streamed.select(cols).collect()) == \
        sorted(tuple(r) for r in batch.select(cols).collect())


def test_hourly_stream_equals_batch(spark, sf001):
    split = _split_copy(sf001, "subscription_events", 3)
    root = ST.new_run_dir(spark, "test-stream-hourly")
    path = SJ.hourly_stream(spark, split, root, max_files_per_trigger=1)
    streamed = {(r.hour, r.platform): r.subscription_cnt for r in spark.read.parquet(path).collect()}
    ev = jobs.tables(spark, sf001).subscription_events
    batch = (ev.where((F.col("event") == "Subscribed") & (F.col("subscription_id") != ""))
             .groupBy(F.date_trunc("hour", "datetime").alias("h"), "platform")
             .agg(F.count_distinct(F.struct("subscription_id", "product_code")).alias("n")).collect())
    assert streamed == {(r.h, r.platform): r.n for r in batch}
    week = {(r.dt, r.platform): r.subscription_cnt for r in RJ.hourly_subscriptions(spark, sf001).collect()
            if r.subscription_cnt > 0}
    assert all(streamed[k] == v for k, v in week.items())


def test_enrolment_stream_equals_first_day_rule(spark, sf001):
    split = _split_copy(sf001, "app_events", 3)
    root = ST.new_run_dir(spark, "test-stream-enrol")
    for _ in range(2):  # the second run finds nothing new
        target = SJ.enrolment_stream(spark, split, root, jobs.FLAGSHIP_EXPERIMENT, jobs.FLAGSHIP_CLIENT, max_files_per_trigger=1)
        streamed = sorted(tuple(r) for r in jobs.read_enrolments(spark, target).collect())
        assert streamed == sorted(tuple(r) for r in jobs.enrol_first_day(spark, sf001).collect())


def _events_world(spark, rows) -> str:
    """A made-up experiment whose app events are stored one row a file, in this order."""
    folder = build(spark, {"experiments": [dict(date_end=0)], "experiment_windows": [dict(date_end=0)],
                           "app_events": [dict(datetime=ts(2026, *day, 9), unified_id=i, experiment_variations=[v]) for i, v, *day in rows]})
    return _split_copy(folder, "app_events", len(rows), [t for t in TABLES if os.path.exists(os.path.join(folder, f"{t}.parquet"))])


def _enrolled(spark, target):
    return sorted((r.unified_id, r.variation, str(dt.datetime.fromtimestamp(r.exp_start_dt, dt.timezone.utc).date())[5:])
                  for r in jobs.read_enrolments(spark, target).collect())


def test_late_rows_one_a_file_and_a_stop_in_between(spark, monkeypatch):
    """The first day counts however late it comes, also when the run stops before it enrols people."""
    folder = _events_world(spark, [(1, 2, 5, 30), (2, 1, 4, 3), (1, 1, 4, 2), (1, 2, 4, 2), (2, 2, 4, 9)])
    root = ST.new_run_dir(spark, "test-stream-late")
    stream = lambda: SJ.enrolment_stream(spark, folder, root, 7001, "NXT_IOS", max_files_per_trigger=1)
    with monkeypatch.context() as m:
        m.setattr(jobs, "append_new_people", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stream()
    assert _enrolled(spark, stream()) == [(1, 1, "04-02"), (1, 2, "04-02"), (2, 1, "04-03")]


def test_later_runs_add_people_and_revise_nobody(spark):
    folder = _events_world(spark, [(1, 2, 4, 20), (2, 1, 4, 3), (3, 1, 4, 25), (1, 1, 4, 2), (3, 2, 4, 4)])
    files = os.path.join(folder, "app_events.parquet")
    late = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    for name in ("part-002.parquet", "part-003.parquet", "part-004.parquet"):
        shutil.move(os.path.join(files, name), late)
    root = ST.new_run_dir(spark, "test-stream-later")
    stream = lambda: SJ.enrolment_stream(spark, folder, root, 7001, "NXT_IOS", max_files_per_trigger=1)
    first = [(1, 2, "04-20"), (2, 1, "04-03")]
    assert _enrolled(spark, stream()) == first
    for name in os.listdir(late):
        shutil.copy2(os.path.join(late, name), files)
    assert _enrolled(spark, stream()) == first + [(3, 2, "04-04")]
