"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from cohortflow.plans import jobs, message_jobs, report_jobs
from cohortflow.plans.reference_sql import reference_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

SQL = reference_sql()


ALIASES = {"densify_daily": "densify_daily_job"}


def job(name):
    name = ALIASES.get(name, name)
    for module in (jobs, message_jobs, report_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(sf001), SQL[name], df.columns)
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, f"{name}: spark-only {only_spark}; duckdb-only {only_duck}"
