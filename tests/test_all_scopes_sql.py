"""The one-plan enrolment of every scope equals DuckDB SQL written per scope from the catalog."""

from __future__ import annotations

import re

from cohortflow import settings as S
from cohortflow.plans import jobs
from cohortflow.plans.scopes import scopes_from_catalog
from tests.compare import diff, duck, rows_of_duck, rows_of_spark


def _scope_sql(sc) -> str:
    web = sc.client == S.WEB_CLIENT
    table = "web_events" if web else "app_events"
    se = (sc.start_event or "").replace("'", "''")
    start = f"(e.event = '{se}' AND ('{se}' <> 'App Experiment Start' OR e.item_id = {sc.exp_id}))"
    uwf = f"coalesce(({sc.options['uwf']}), false)" if "uwf" in sc.options else "true"
    uhf = f"coalesce(({sc.options['uhf']}), false)" if "uhf" in sc.options else "true"
    rights = []
    for i, p in enumerate(S.RIGHTS_PRODUCTS):
        digits = S.RIGHTS_CLASSES[(sc.options.get(f"{p}_rights") or "all").strip().lower()]
        if digits is not None:
            rights.append(f"((rights // {10 ** i}) % 10) IN ({', '.join(map(str, digits))})")
    rights_ok = " AND ".join(rights) or "true"
    if web:
        keep = f"e.platform = 1 AND (e.event = 'App Install' OR ({start} AND {uwf}))"
        agg = """min(struct_pack(t := datetime, r := rights, u := user_id, cn := country IS NOT NULL, c := country,
                                 a := auth)) FILTER (WHERE event <> 'App Install') AS f,
                 coalesce(min(struct_pack(t := datetime, i := item_id)) FILTER (WHERE event = 'App Install'),
                          struct_pack(t := NULL::TIMESTAMPTZ, i := 0::BIGINT)).i AS pa"""
    else:
        keep = f"{start} AND {uwf}"
        agg = """min(struct_pack(t := datetime, r := rights, u := user_id, p := payment_account_id,
                                 cn := country IS NOT NULL, c := country, a := auth)) AS f,
                 NULL AS pa"""
    return f"""
    (WITH ev AS (
       SELECT e.*, e.experiment_variations[list_position(e.experiment_ids, {sc.exp_id}::BIGINT)] AS variation
       FROM {table} e
       WHERE e.source = '{sc.client}' AND e.unified_id > 0
         AND e.datetime >= to_timestamp({sc.window_start}) AND e.datetime <= to_timestamp({sc.window_end})
         AND {keep}
     ), g AS (
       SELECT date AS dt, unified_id, variation, {agg} FROM ev WHERE variation > 0 GROUP BY ALL
     ), daily AS (
       SELECT dt, unified_id, variation, floor(epoch(f.t))::BIGINT AS exp_start_dt, f.r AS rights, f.u AS user_id,
              {"pa" if web else "f.p"} AS payment_account_id, f.c AS country, f.a AS auth
       FROM g WHERE f IS NOT NULL AND timezone('UTC', f.t)::DATE = dt
     ), seg AS (
       SELECT * FROM daily WHERE {uhf} AND {rights_ok}
     )
     SELECT {sc.exp_id}::BIGINT AS exp_id, '{sc.client}' AS client, '{sc.segment}' AS segment, unified_id, variation,
            exp_start_dt, rights, user_id, payment_account_id, country, auth
     FROM seg s WHERE dt = (SELECT min(dt) FROM seg s2 WHERE s2.unified_id = s.unified_id))"""


def test_all_scopes_enrolment_equals_per_scope_sql(spark, sf001):
    t = jobs.tables(spark, sf001)
    scopes = [s for s in scopes_from_catalog(t.experiments, t.experiment_windows) if s.window_start is not None]
    assert any(s.options.get("uwf") for s in scopes) and any(s.options.get("uhf") for s in scopes)
    sql = "\nUNION ALL\n".join(_scope_sql(s) for s in scopes)
    df = jobs.all_scopes_enrolment(spark, sf001)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(sf001), sql, df.columns)
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)
    assert len(got) > 100
