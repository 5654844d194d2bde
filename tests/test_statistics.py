"""Pooled running variance and the z-test against hand-worked numbers and the standard library."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest

from cohortflow.operators.cumulative import cumulative_variance, densify_daily
from cohortflow.operators.significance import effect_size, z_test, z_test_from_pvalue

PAIRS = "dt date, metric string, test_variation int, mean_0 double, var_0 double, n_0 double, mean_1 double, " \
        "var_1 double, n_1 double"


def test_pooled_running_variance_matches_hand_worked_days(spark):
    days = {1: [0, 0, 10], 2: [], 3: [5], 4: [0, 20, 0, 4]}
    rows = []
    for d, xs in days.items():
        if xs:
            v = statistics.variance(xs) if len(xs) > 1 else 0.0
            rows.append((dt.date(2026, 1, d), 1, len(xs), float(sum(xs)), v))
    daily = spark.createDataFrame(rows, "dt date, variation int, n long, s double, v double")
    dense = densify_daily(daily, ["n", "s", "v"])
    got = {r.dt.day: r.var_cum for r in cumulative_variance(dense).collect()}
    assert got[1] == pytest.approx(33.333333, abs=1e-6)
    assert got[2] == pytest.approx(33.333333, abs=1e-6)
    assert got[3] == pytest.approx(22.916667, abs=1e-6)
    assert got[4] == pytest.approx(50.125, abs=1e-6)
    every = [x for d in sorted(days) for x in days[d]]
    assert got[4] == pytest.approx(statistics.variance(every), abs=1e-9)


def _pairs(spark, rows):
    return spark.createDataFrame([(dt.date(2026, 1, 1), "m", 2 + i, *r) for i, r in enumerate(rows)], PAIRS)


def test_z_test_hand_worked(spark):
    pairs = _pairs(spark, [(0.10, 0.09, 1000.0, 0.13, 0.1131, 1000.0), (2.0, 25.0, 400.0, 2.5, 36.0, 500.0)])
    got = {r.test_variation: r for r in z_test(pairs).collect()}
    a, b = got[2], got[3]
    assert a.se == pytest.approx(0.014251, abs=1e-6)
    assert a.pvalue == pytest.approx(0.035285, abs=1e-6)
    assert (a.ci_low, a.ci_high) == (pytest.approx(0.002068, abs=1e-6), pytest.approx(0.057932, abs=1e-6))
    assert b.se == pytest.approx(0.366742, abs=1e-6)
    assert b.pvalue == pytest.approx(0.172771, abs=1e-6)
    z = abs(b.mean_diff) / b.se
    assert b.pvalue == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-12)


def test_effect_size_and_solved_p(spark):
    pairs = _pairs(spark, [(0.10, 0.09, 1000.0, 0.13, 0.1131, 1000.0), (2.0, 25.0, 400.0, 2.5, 36.0, 500.0)])
    d = {r.test_variation: r.cohen_d for r in effect_size(pairs).collect()}
    assert d[2] == pytest.approx(0.094094, abs=1e-6)
    assert d[3] == pytest.approx(0.089542, abs=1e-6)
    solved = {r.test_variation: r for r in z_test_from_pvalue(pairs).collect()}
    assert solved[3].implied_se == pytest.approx(0.255107, abs=1e-6)
    assert solved[3].implied_diff == pytest.approx(0.718802, abs=1e-6)


def test_degenerate_rows(spark):
    nan = float("nan")
    pairs = _pairs(spark, [(0.0, 0.0, 10.0, 0.0, 0.0, 12.0),      # both arms at 0%: se 0
                           (nan, 0.1, 10.0, 0.2, 0.1, 10.0),       # NaN mean
                           (0.5, -0.3, 10.0, 0.4, -0.2, 10.0),     # negative variance inside the root
                           (0.5, 0.25, 1.0, 0.4, 0.24, 1.0)])      # n0 + n1 - 2 = 0
    z = {r.test_variation: r for r in z_test(pairs).collect()}
    assert z[2].se is None and z[2].pvalue is None and z[2].ci_low is None
    assert z[3].pvalue == 1.0 and (z[3].ci_low, z[3].ci_high) == (0.0, 0.0)
    assert z[4].se is None and z[4].pvalue is None
    d = {r.test_variation: r.cohen_d for r in effect_size(pairs).collect()}
    assert d[3] == 0.0 and d[5] is None


def test_densify_fills_gaps_nan_and_null(spark):
    daily = spark.createDataFrame(
        [(dt.date(2026, 1, 1), 1, 3, float("nan")), (dt.date(2026, 1, 3), 2, None, 2.0)],
        "dt date, variation int, members long, revenue double")
    out = {(r.dt.day, r.variation): (r.members, r.revenue) for r in densify_daily(daily, ["members", "revenue"]).collect()}
    assert len(out) == 6
    assert out[(1, 1)] == (3, 0.0) and out[(3, 2)] == (0, 2.0) and out[(2, 1)] == (0, 0.0)
    assert densify_daily(daily.limit(0), ["members", "revenue"]).count() == 0


def test_sample_ratio_check_against_closed_forms(spark):
    from cohortflow.operators.significance import sample_ratio_check
    rows = [(1, "NXT_IOS", "Total", i, 1) for i in range(60)] + [(1, "NXT_IOS", "Total", 100 + i, 2) for i in range(40)]
    rows += [(2, "NXT_IOS", "Total", i, v) for i, v in enumerate([1] * 30 + [2] * 30)]   # variation 3 empty
    enr = spark.createDataFrame(rows, "exp_id long, client string, segment string, unified_id long, variation int")
    var = spark.createDataFrame([(1, 2), (2, 3)], "exp_id long, variations int")
    got = {r.exp_id: r for r in sample_ratio_check(enr, var).collect()}
    assert got[1].chi2 == pytest.approx(4.0) and got[1].pvalue == pytest.approx(math.erfc(math.sqrt(2.0)), rel=1e-9)
    assert got[2].chi2 == pytest.approx(30.0) and got[2].pvalue == pytest.approx(math.exp(-15.0), rel=1e-9)
    assert got[2].mismatch and not got[1].mismatch and got[2].min_share == 0.0
