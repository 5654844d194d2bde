"""Replacing one scope's months, conforming before a write, and CSV export read back."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from cohortflow.sinks import storage as ST

SCHEMA = (StructType().add("exp_id", LongType()).add("client", StringType()).add("segment", StringType())
          .add("month", StringType()).add("dt", DateType()).add("v", DoubleType()))


def _rows(spark, scope, months):
    data = [(scope[0], scope[1], scope[2], m, dt.date(int(m[:4]), int(m[4:]), 1), float(i))
            for i, m in enumerate(months)]
    return spark.createDataFrame(data, SCHEMA)


def test_replace_scope_clears_old_months_only(spark):
    path = os.path.join(ST.new_run_dir(spark, "test-replace"), "results")
    a, b = (1, "NXT_IOS", "Total"), (2, "NXT_IOS", "Total")
    ST.replace_scope(_rows(spark, a, ["202603", "202604"]), path, *a)
    ST.replace_scope(_rows(spark, b, ["202603"]), path, *b)
    ST.replace_scope(_rows(spark, a, ["202605"]), path, *a)
    got = sorted((r.exp_id, r.month) for r in ST.read_scope_table(spark, path, SCHEMA).collect())
    assert got == [(1, "202605"), (2, "202603")]
    ST.replace_scope(_rows(spark, a, ["202605"]), path, *a)
    assert sorted((r.exp_id, r.month) for r in ST.read_scope_table(spark, path, SCHEMA).collect()) == got
    ST.replace_scope(_rows(spark, a, []), path, *a)
    assert sorted((r.exp_id, r.month) for r in ST.read_scope_table(spark, path, SCHEMA).collect()) == [(2, "202603")]


def test_conform_output(spark):
    df = spark.createDataFrame([(None, None, float("nan"), None), ("x", 3, 1.5, dt.date(2026, 1, 1))],
                               "s string, i int, d double, t date")
    got = [tuple(r) for r in ST.conform_output(df).collect()]
    assert got == [("", 0, None, None), ("x", 3, 1.5, dt.date(2026, 1, 1))]


def test_export_csv_round_trip(spark):
    root = ST.new_run_dir(spark, "test-csv")
    daily = spark.createDataFrame([(dt.date(2026, 1, 1), 1, 3, "NXT_IOS", "Total"),
                                   (dt.date(2026, 1, 1), 2, 4, "NXT_IOS", "Total"),
                                   (dt.date(2026, 1, 1), 1, 5, "NXT_ANDROID", "Total")],
                                  "dt date, variation int, members long, client string, segment string")
    got = {(r.kind, r.client): r.rows for r in ST.export_csv({"daily": daily}, root).collect()}
    assert got == {("daily", "NXT_IOS"): 2, ("daily", "NXT_ANDROID"): 1}
    back = spark.read.option("header", True).schema("dt date, variation int, members long").csv(
        os.path.join(root, "daily", "client=NXT_IOS", "segment=Total"))
    assert sorted(tuple(r) for r in back.collect()) == [(dt.date(2026, 1, 1), 1, 3), (dt.date(2026, 1, 1), 2, 4)]


def test_replace_experiment_clears_every_scope_of_it(spark):
    path = os.path.join(ST.new_run_dir(spark, "test-replace-exp"), "results")
    a, a2, b = (1, "NXT_IOS", "Total"), (1, "NXT_ANDROID", "Total"), (2, "NXT_IOS", "Total")
    ST.replace_scope(_rows(spark, a, ["202603"]), path, *a)
    ST.replace_scope(_rows(spark, a2, ["202604"]), path, *a2)
    ST.replace_scope(_rows(spark, b, ["202603"]), path, *b)
    ST.replace_experiment(_rows(spark, a, ["202605"]), path, 1)
    got = sorted((r.exp_id, r.client, r.month) for r in ST.read_scope_table(spark, path, SCHEMA).collect())
    assert got == [(1, "NXT_IOS", "202605"), (2, "NXT_IOS", "202603")]


def test_scopes_stored_under_another_catalogue_are_kept_and_read(spark):
    path = os.path.join(ST.new_run_dir(spark, "test-catalogue"), "results")
    a, b = (1, "NXT_IOS", "007"), (2, "NXT_IOS", "Total")
    ST.replace_scope(_rows(spark, a, ["202603"]), path, *a)
    spark.sql(f"DROP TABLE {ST._table_name(path)}")  # as in a session that has never seen the table
    ST.replace_scope(_rows(spark, b, ["202604"]), path, *b)
    got = sorted((r.exp_id, r.segment, r.month) for r in ST.read_scope_table(spark, path, SCHEMA).collect())
    assert got == [(1, "007", "202603"), (2, "Total", "202604")]
