"""Ids that share payment accounts, against a plain search through the same links."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cohortflow.operators.identities import payers
from cohortflow.plans.report_jobs import linked_identities
from cohortflow.sources.tables import Tables
from tests.worlds import build, ts


def searched(uses):
    """Payers of (id, account) pairs by walking from each id over all shared accounts."""
    accounts, ids = defaultdict(set), defaultdict(set)
    for i, account in uses:
        ids[i].update([account] if account else [])
        accounts[account].update([i] if account else [])
    found = {}
    for start in sorted(ids):
        if start not in found:
            group, todo = {start}, [start]
            while todo:
                new = set().union(*(accounts[a] for a in ids[todo.pop()])) - group
                group |= new
                todo += new
            found |= {i: (start, len(group)) for i in group}
    return found


def as_dict(df):
    rows = df.collect()
    assert len({r.unified_id for r in rows}) == len(rows)
    return {r.unified_id: (r.payer_id, r.identities) for r in rows}


def test_which_columns_name_an_account(spark):
    at = dict(datetime=ts(2026, 4, 5))
    folder = build(spark, {
        "app_events": [dict(at, unified_id=5, payment_account_id=70), dict(at, unified_id=5, payment_account_id=70), dict(at, unified_id=0, payment_account_id=71),
                       dict(at, unified_id=8, payment_account_id=0), dict(at, unified_id=9, payment_account_id=0), dict(at, unified_id=70)],
        "web_events": [dict(at, unified_id=3, event="App Install", item_id=70), dict(at, unified_id=4, event="app install", item_id=70), dict(at, unified_id=6, item_id=70)],
        "subscription_events": [dict(at, unified_id=3, payment_account_id=71), dict(at, unified_id=2, payment_account_id=71), dict(at, unified_id=-1, payment_account_id=71)]})
    assert as_dict(linked_identities(spark, folder)) == {2: (2, 3), 3: (2, 3), 5: (2, 3)} | {i: (i, 1) for i in (4, 6, 8, 9, 70)}
    assert linked_identities(spark, build(spark, {})).count() == 0


@pytest.mark.parametrize("shape", ["chain", "one account", "one id", "random"])
def test_payers_of_any_shape(spark, shape):
    rng = random.Random(5)
    names = rng.sample(range(1, 10**12), 300)
    uses = {"chain": [(names[i], a) for i in range(300) for a in (i, i + 1)], "one account": [(i, 7) for i in names],
            "one id": [(names[0], a) for a in range(1, 300)] + [(i, 40) for i in names[1:3]],
            "random": [(rng.choice(names), rng.randrange(400) or None) for _ in range(420)]}[shape]
    uses = [(i, a or None) for i, a in set(uses)]
    got = as_dict(payers(spark.createDataFrame(uses, "unified_id bigint, account bigint")))
    assert got == searched(uses)


def test_payers_in_the_logs(spark, sf001):
    t = Tables(spark, sf001)
    uses = [tuple(r) for r in t.app_events.select("unified_id", "payment_account_id").union(t.subscription_events.select("unified_id", "payment_account_id")).distinct().collect()]
    uses += [(r.unified_id, r.item_id if r.event == "App Install" else 0) for r in t.web_events.select("unified_id", "item_id", "event").distinct().collect()]
    got = as_dict(linked_identities(spark, sf001))
    assert got == searched([(i, max(a, 0)) for i, a in uses if i > 0]) and max(n for _, n in got.values()) > 1
