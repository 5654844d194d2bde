"""Segment texts: Python literals, and predicates that Spark cannot run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortflow.functions.config import segments_map
from cohortflow.plans import jobs
from cohortflow.plans.scopes import ScopePlan, scopes_from_catalog
from tests.worlds import build, ts

EVERYONE = {"Total": {"pro_rights": "All"}}


@pytest.mark.parametrize("text, want", [
    ("""{'a': {'uwf': "auth = 1 and True or rights > 0"}}""", {"a": {"uwf": "auth = 1 and True or rights > 0"}}),
    ("{'a': {'uwf': None, 'x': True,}, }", {"a": {"uwf": "None", "x": "True"}}),
    ("""{'a': {'uwf': "f(', ]')"}}""", {"a": {"uwf": "f(', ]')"}}),
    ("{'a': {'x': true}}", EVERYONE),
    ("{'a': {'x': '1'}, 'b': {'x': '2'}, 'a': {'x': '3'}}", {"a": {"x": "3"}, "b": {"x": "2"}}),
    ("{'a': {'x': 'a' 'b', 'y': ''}}", {"a": {"x": "ab", "y": ""}}),
    ("{'a': {'x'", EVERYONE),
])
def test_segments_are_python_literals(spark, text, want):
    assert spark.range(1).select(segments_map(F.lit("segments: " + text))).first()[0] == want


def test_a_malformed_predicate_rejects_its_own_scope_only(spark):
    broken = {7002: "auth = = 1", 7003: "no_such_column > 0", 7005: "country rlike \\'(\\'", 7006: "auth + 1",
              7007: "auth = 0 or date_format(datetime, \\'bbbb\\') = country"}
    texts = {7001: "auth = 0", **broken, 7004: "cast(country as int) = 1"}  # the last cast always fails
    folder = build(spark, {
        "experiments": [dict(id=i, configuration="segments: {'s': {'uwf': '%s'}}" % text) for i, text in texts.items()],
        "experiment_windows": [dict(id=i) for i in texts],
        "app_events": [dict(datetime=ts(2026, 4, 2), experiment_ids=list(texts), experiment_variations=[1] * len(texts))]})
    got = jobs.all_scopes_enrolment(spark, folder).collect()
    assert [(r.exp_id, r.segment, r.unified_id) for r in got] == [(7001, "s", 1)]
    t = jobs.tables(spark, folder)
    plan = ScopePlan.compile(scopes_from_catalog(t.experiments, t.experiment_windows))
    assert {r[0] for r in plan.rejects} == set(broken)
    reasons = {r.exp_id: r.reason for r in jobs.segment_rejects(spark, folder).collect()}
    assert "no_such_column" in reasons[7003] and "(" in reasons[7005] and all(reasons.values())


def test_segment_rejects_lists_every_faulty_option_of_the_edited_catalogue(spark):
    config = lambda text: "segments: " + text
    edits = [  # made-up edits: the second of two in one second counts, later ones don't yet
        dict(edit_id=5, exp_id=7001, edited_at=ts(2026, 4, 3), configuration=config("{'old': {'uwf': 'x >'}}")),
        dict(edit_id=6, exp_id=7001, edited_at=ts(2026, 4, 3), configuration=config(
            "{'a': {'uwf': 'payment_account_id > 0', 'uhf': 'auth = ', 'pro_rights': 'Any Paid', 'edu_rights': 'any paid '}, "
            "'b': {'uwf': 'platform = 1', 'shf': 'trial + 1', 'swf': 'usd_price > 0', 'note': 'x >'}, 'c': {'shf': 'revenue > 0', 'book_rights': ''}}")),
        dict(edit_id=2, exp_id=7001, edited_at=ts(2026, 7, 1), configuration=None),
        dict(edit_id=9, exp_id=7002, edited_at=ts(2026, 4, 3), configuration=None)]
    folder = build(spark, {"experiments": [dict(clients="NXT_IOS NX_WEB"), dict(id=7002, configuration=config("{'a': {'uwf': 'x >'}}"))],
                           "experiment_windows": [dict()], "configuration_edits": edits})
    got = jobs.segment_rejects(spark, folder).collect()
    both = [("a", "uhf"), ("a", "edu_rights"), ("b", "shf"), ("c", "shf"), ("c", "book_rights")]
    want = {(c, *x) for c in ("NXT_IOS", "NX_WEB") for x in both} | {("NX_WEB", "a", "uwf"), ("NXT_IOS", "b", "uwf")}
    assert {(r.client, r.segment, r.option) for r in got} == want and len(got) == len(want)
    assert all(r.exp_id == 7001 and r.reason for r in got)
