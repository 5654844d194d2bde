"""Configuration parsing, client lists, entitlement digits and billing helpers on built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortflow.functions.columns import rights_digit, upgrade_credit
from cohortflow.operators.experiments import config_project_link, config_segments, experiment_info
from cohortflow.schemas import INPUTS


def _experiments(spark, rows):
    base = dict(id=1, product="NX", name="[NX Product] x", status=1, archive=0, date_start=100, date_end=50,
                variations=2, experiment_event_start="Paywall View", configuration=None, clients=None,
                clients_options=None)
    data = []
    for i, r in enumerate(rows):
        d = dict(base, id=i + 1, **r)
        data.append(tuple(d[f] for f in INPUTS["experiments"].fieldNames()))
    return spark.createDataFrame(data, INPUTS["experiments"])


def test_segments_blocks(spark):
    cfgs = [
        "segments: {'Total': {'pro_rights': 'all'}, 'US': {'uwf': \"country = 'US'\"}}",
        "x\nsegments: {\n 'Paid': {'pro_rights': 'any paid', 'book_rights': 'EMPTY'},\n 'R': {'uhf': 'auth = 1'},\n}",
        "segments: {'Flag': {'x': True}}",
        "segments: {'Broken': {'pro_rights': 'free'}",
        None,
        "project: a segments: {}",
        "no block here",
    ]
    df = _experiments(spark, [dict(configuration=c) for c in cfgs])
    got = {}
    for r in config_segments(df).collect():
        got.setdefault(r.id, {})[r.segment] = dict(r.options)
    assert got[1] == {"Total": {"pro_rights": "all"}, "US": {"uwf": "country = 'US'"}}
    assert got[2] == {"Paid": {"pro_rights": "any paid", "book_rights": "EMPTY"}, "R": {"uhf": "auth = 1"}}
    assert got[3] == {"Flag": {"x": "True"}}
    assert got[4] == got[5] == got[7] == {"Total": {"pro_rights": "All"}}
    assert 6 not in got


def test_project_links(spark):
    cfgs = ["project: https://t.example/browse/A-1#overview\nsegments: {}", "project:'https://t.example/B-2', x",
            "see https://t.example/C-3, owner", None, "Project: nothing", 'project: "https://t.example/D-4"']
    df = _experiments(spark, [dict(configuration=c) for c in cfgs])
    got = {r.id: r.project for r in config_project_link(df).collect()}
    assert got == {1: "https://t.example/browse/A-1", 2: "'https://t.example/B-2'", 3: "https://t.example/C-3",
                   4: "", 5: "", 6: "https://t.example/D-4"}


def test_client_lists_validity_and_open_windows(spark):
    df = _experiments(spark, [
        dict(clients='["NXT_IOS","NX_WEB"]', experiment_event_start="xxx", date_start=10, date_end=10),
        dict(clients="NX_IOS;NX_ANDROID;NX_WEB", experiment_event_start="", date_start=10, date_end=20),
        dict(clients=" ,; ", experiment_event_start=None),
        dict(clients="NXT_IOS NXT_IOS", experiment_event_start="App Experiment Start", product="TOOLS"),
    ])
    got = {r.id: r for r in experiment_info(df).collect()}
    assert got[1].clients_list == ["NXT_IOS", "NX_WEB"] and not got[1].is_valid and got[1].is_open
    assert got[2].clients_list == ["NX_IOS", "NX_ANDROID", "NX_WEB"] and not got[2].is_open
    assert got[3].clients_list == ["NXT_IOS", "NXT_ANDROID", "NX_WEB"] and not got[3].is_valid
    assert 4 not in got


def test_rights_digits(spark):
    row = spark.range(1).select(*[rights_digit(F.lit(54321), i).alias(f"d{i}") for i in range(5)]).first()
    assert [row[f"d{i}"] for i in range(5)] == [1, 2, 3, 4, 5]


def test_upgrade_credit_parsing(spark):
    rows = [(["usd_refund"], ["-4.5"]), (["a", "usd_refund", "usd_refund"], ["x", "2.25", "9"]),
            (["usd_refund"], ["n/a"]), ([], [])]
    df = spark.createDataFrame(rows, "param_keys array<string>, param_values array<string>")
    got = [r.c for r in df.select(upgrade_credit().alias("c")).collect()]
    assert got == [4.5, -2.25, 0.0, 0.0]


def _python_segments(cfg):
    """The segment rule written as a plain loop with Python's literal parser."""
    import ast
    fallback = {"Total": {"pro_rights": "All"}}
    if cfg is None or "segments:" not in cfg:
        return fallback
    after = cfg[cfg.index("segments:") + len("segments:"):]
    if "{" not in after:
        return fallback
    block, depth = after[after.index("{"):], 0
    for i, ch in enumerate(block):
        depth += (ch == "{") - (ch == "}")
        if depth == 0:
            block = block[:i + 1]
            break
    else:
        return fallback
    try:
        value = ast.literal_eval(block)
    except (ValueError, SyntaxError):
        return fallback
    if not isinstance(value, dict) or not all(isinstance(v, dict) for v in value.values()):
        return fallback
    return {k: {o: str(x) for o, x in v.items()} for k, v in value.items()}


def test_segments_match_python_literals_on_every_configuration(spark, sf001):
    from cohortflow.sources.tables import read_table
    exps = read_table(spark, sf001, "experiments")
    got = {}
    for r in config_segments(exps).collect():
        got.setdefault(r.id, {})[r.segment] = dict(r.options)
    for r in exps.select("id", "configuration").collect():
        assert got.get(r.id, {}) == _python_segments(r.configuration), r.id
