"""Tiny input folders built row by row, for tests that need exact, odd cases.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cohortflow.schemas import INPUTS

UTC = dt.timezone.utc


def ts(y, m, d, hh=0, mm=0, ss=0):
    return dt.datetime(y, m, d, hh, mm, ss, tzinfo=UTC)


def epoch(y, m, d, hh=0, mm=0, ss=0):
    return int(ts(y, m, d, hh, mm, ss).timestamp())


DEFAULTS = {
    "experiments": dict(id=7001, product="NX", name="[NX Monetization] t", status=1, archive=0,
                        date_start=epoch(2026, 4, 1), date_end=epoch(2026, 4, 20), variations=2,
                        experiment_event_start="Paywall View", configuration=None, clients="NXT_IOS",
                        clients_options=None),
    "experiment_windows": dict(id=7001, product="NX", date_start=epoch(2026, 4, 1), date_end=epoch(2026, 4, 20)),
    "configuration_edits": dict(edit_id=1, exp_id=7001, edited_at=ts(2026, 4, 1), configuration=None),
    "app_events": dict(date=None, datetime=None, event="Paywall View", source="NXT_IOS", unified_id=1, user_id=0,
                       payment_account_id=0, item_id=0, rights=0, country="US", auth=0, experiment_ids=[7001],
                       experiment_variations=[1]),
    "web_events": dict(date=None, datetime=None, event="Paywall View", source="NX_WEB", unified_id=1, user_id=0,
                       item_id=0, rights=0, country="US", auth=0, experiment_ids=[7001], experiment_variations=[1],
                       platform=1),
    "subscription_events": dict(date=None, datetime=None, event="Subscribed", subscription_id="s1", product_code="p",
                                product_id="app.nx.pro.1month", platform="NXT_IOS", datetime_next_billing=None,
                                trial=0, duration_count=1, service_name="Pro", funnel_source="Paywall", user_id=0,
                                unified_id=1, payment_account_id=0, usd_price=10.0, param_keys=[], param_values=[]),
    "exit_survey": dict(survey_id=1, date_created=None, answer=7, other_answer=""),
    "raw_messages": dict(channel="D1", ts="1775001600.000100", thread_ts=None, user="U1", bot_id=None,
                         reply_to_ts=None, subtype=None, text="", files=None),
    "chat_users": dict(id="U1", display_name="", real_name=None, name="u1"),
    "heartbeats": dict(ts=None, created_at=None),
}


def build(spark, tables: dict[str, list[dict]], folder: str | None = None) -> str:
    """Write each table's rows (defaults filled in) as ``<folder>/<name>.parquet``; return the folder."""
    folder = folder or tempfile.mkdtemp(prefix="world-", dir="/tmp")
    for name, schema in INPUTS.items():
        rows = []
        for r in tables.get(name, []):
            full = dict(DEFAULTS[name], **r)
            if "datetime" in full and full.get("date") is None and full.get("datetime") is not None:
                full["date"] = full["datetime"].date()
            rows.append(tuple(full[f] for f in schema.fieldNames()))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet.dir"))
        # Store each table as the single file the readers expect.
        part = [f for f in os.listdir(os.path.join(folder, f"{name}.parquet.dir")) if f.endswith(".parquet")][0]
        os.replace(os.path.join(folder, f"{name}.parquet.dir", part), os.path.join(folder, f"{name}.parquet"))
    return folder
