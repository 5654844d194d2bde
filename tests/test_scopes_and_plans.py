"""One plan for every scope equals a run per scope; plans stay JVM-side and prune their scans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import measures as M
from cohortflow.plans import jobs
from cohortflow.plans.pipeline import Run
from cohortflow.plans.scopes import ScopePlan, scopes_from_catalog


def test_all_scopes_equal_single_scope_runs(spark, sf001):
    t = jobs.tables(spark, sf001)
    every = jobs.all_scopes_daily_metrics(spark, sf001)
    scopes = scopes_from_catalog(t.experiments, t.experiment_windows)
    picked = [s for s in scopes if s.segment in ("Returning", "US", "Free", "Paid")][:4] + \
             [s for s in scopes if s.client == "NX_WEB"][:1]
    assert picked
    for sc in picked:
        alone = Run(t, ScopePlan.compile([sc])).daily_metrics().select(*M.DAY, *M.MEASURES)
        part = every.where((F.col("exp_id") == sc.exp_id) & (F.col("client") == sc.client)
                           & (F.col("segment") == sc.segment))
        a = sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in alone.collect())
        b = sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in part.collect())
        assert a == b, (sc.exp_id, sc.client, sc.segment)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_push_filters(spark, sf001):
    df = jobs.first_exposure_app(spark, sf001)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters" in plan and "source" in plan and "date" in plan
    facts = jobs.subscription_facts(spark, sf001)
    assert "PythonUDF" not in _plan(facts)


@pytest.mark.parametrize("name", ["daily_metrics", "subscription_facts", "first_exposure_web", "message_normalize",
                                  "hourly_subscriptions", "all_scopes_enrolment", "message_catchup"])
def test_odd_tables_run(spark, name):
    from cohortflow.plans import message_jobs, report_jobs
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    fn = next(getattr(m, name) for m in (jobs, message_jobs, report_jobs) if hasattr(m, name))
    fn(spark, odd).collect()
