"""Message log on made-up chat events: normalising, encryption, ingest once, backlog, labels, context."""

from __future__ import annotations

import os
import random
import re
import statistics

import pytest
from pyspark.sql import functions as F

from cohortflow.operators import messages as MSG
from cohortflow.plans import message_jobs as MJ
from cohortflow.schemas import MESSAGE_LOG
from cohortflow.sinks import storage as ST
from tests.worlds import build, ts

OWNER = "U0NXOWNER01"


def _m(channel, t, user=OWNER, text="", **kw):
    return dict(channel=channel, ts=t, user=user, text=text, **kw)


def _world(spark):
    # Chat rows below are made up for the test.
    return build(spark, {
        "chat_users": [dict(id=OWNER, display_name="", real_name="Owner", name="own"),
                       dict(id="U2", display_name="  ", real_name=None, name="u2")],
        "heartbeats": [dict(ts=ts(2026, 4, 1), created_at=ts(2026, 4, 1))],
        "raw_messages": [
            _m("D1", "1775001700.000100", text="exp # ３０１４"),           # full-width digits
            _m("D1", "1775001800.000100", text="  EXP#0042  "),
            _m("D1", "1775001900.000100", text="what changed?"),
            _m("D1", "1775001900.000100", text="edited later"),           # redelivery, edit dropped
            _m("C1", "1775002000.000100", text="hello <@B0NXBOT001>", thread_ts="1775001000.000100"),
            _m("C1", "1775002100.000100", user=None, bot_id="B1", text="answer", reply_to_ts="1775002000.000100"),
            _m("C1", "1775002200.000100", user="U2", text="mb user 17"),
            _m("C1", "1775002300.000100", user="U2", text="", subtype="channel_join"),
            _m("G1", "1775002400.000100", text="nxm_exps"),
            _m(None, "1775002500.000100", text="lost"),
            _m("C1", "1775000000.000100", user="U2", text="before heartbeat"),
            _m("C1", "1775001000.000100", user="U2", text="thread root",
               files=[dict(id="F1", name=None, mimetype="text/plain")]),
        ]})


def test_normalize_ingest_once_and_decrypt(spark):
    folder = _world(spark)
    t = MJ.tables(spark, folder)
    norm = MJ.message_normalize(spark, folder).collect()
    assert len(norm) == 10                     # no channel and a user subtype are dropped, repeats kept
    names = {r.user_id: r.user_name for r in norm}
    assert names[OWNER] == "Owner" and names["U2"] == "  " and names["B1"] == "nx-bot"
    root = ST.new_run_dir(spark, "test-ingest")
    key, log = MSG.message_key(spark), os.path.join(root, "log")
    first = MJ.ingest(t.raw_messages, t.chat_users, log, key, os.path.join(root, "s1")).collect()
    again = MJ.ingest(t.raw_messages, t.chat_users, log, key, os.path.join(root, "s2")).collect()
    assert len(first) == 9 and again == []
    stored = spark.read.parquet(log)
    assert "text" not in stored.columns
    back = {(r.channel_id, r.message_ts): r.text for r in MJ.read_message_log(spark, log, key).collect()}
    assert back[("D1", "1775001900.000100")] == "what changed?"
    assert back[("D1", "1775001700.000100")] == "exp # ３０１４"


def test_crypto_round_trip(spark):
    folder = _world(spark)
    rows = MJ.message_text_crypto(spark, folder).collect()
    assert rows and all(r.decrypts_ok and r.tamper_rejected for r in rows)
    again = {(r.channel_id, r.message_ts, r.text_encrypted) for r in MJ.message_text_crypto(spark, folder).collect()}
    assert not again & {(r.channel_id, r.message_ts, r.text_encrypted) for r in rows}


def test_backlog_labels_and_context(spark):
    folder = _world(spark)
    backlog = MJ.unanswered_messages(spark, folder).collect()
    keys = [(r.channel_id, r.message_ts) for r in backlog]
    assert ("C1", "1775002000.000100") not in keys          # answered by the bot
    assert ("C1", "1775000000.000100") not in keys          # before the last heartbeat
    assert keys == sorted(keys, key=lambda k: float(k[1]))
    labels = {(r.channel_id, r.message_ts): (r.label, r.arg) for r in MJ.message_classify(spark, folder).collect()}
    assert labels[("D1", "1775001700.000100")] == ("exp", "3014")
    assert labels[("D1", "1775001800.000100")] == ("exp", "42")
    assert labels[("D1", "1775001900.000100")] == ("agent", "")
    assert labels[("C1", "1775002000.000100")] == ("agent", "")
    assert labels[("C1", "1775002200.000100")] == ("mb_user", "17")
    assert labels[("G1", "1775002400.000100")] == ("batch", "nxm_exps")
    ctx = MJ.message_context(spark, folder).collect()
    triggers = {(r.trigger_channel, r.trigger_ts) for r in ctx}
    assert triggers == {("D1", "1775001900.000100")}
    files = MJ.message_attachments(spark, folder).collect()
    assert files == []
    catchup = MJ.message_catchup(spark, folder).collect()
    assert {(r.channel_id, r.message_ts): r.n_context for r in catchup}[("D1", "1775001900.000100")] == 3


def _chat(spark, rows):
    return build(spark, {"chat_users": [dict()], "heartbeats": [dict(ts=ts(2026, 4, 1), created_at=ts(2026, 4, 1))], "raw_messages": rows})


def test_response_times(spark):
    """Made-up chat: late, repeated and early answers, answers in another channel, and stamps that are no numbers."""
    at = lambda x: f"{1775001600 + x:.6f}"
    bot = lambda channel, t, to: _m(channel, t, user=None, bot_id="B1", text="answer", reply_to_ts=to)
    rows = [_m("C1", at(i), text="nothing") for i in (10, 20, 30, 40, 50, 60)] + [_m("C1", "soon", text="nothing"), _m("C1", at(90_000), text="exp # 5")]
    rows += [bot("C1", at(10.25), at(10)), bot("C1", at(10.000007), at(10)), bot("C1", at(23), at(20)), bot("C1", at(130), at(30)), bot("C1", at(39), at(40)),
             bot("D1", at(51), at(50)), bot("C1", at(60.5), at(60)), bot("C1", at(99), "soon"), bot("C1", at(99.5), "")]
    got = {(str(r.day), r.label): tuple(r)[2:] for r in MJ.bot_response_times(spark, _chat(spark, rows)).collect()}
    assert got == {("2026-04-01", "ignored"): (6, 5, 1.75, 100.0), ("None", "ignored"): (1, 1, None, None), ("2026-04-02", "exp"): (1, 0, None, None)}


def test_exact_median(spark):
    rng = random.Random(9)
    rows = [(g, rng.choice([round(rng.uniform(0, 3), 6), rng.randint(0, 2), 10**9])) for g in ["a", "b", None] for _ in range(rng.choice([40, 41]))] + [("one", 5), ("no", None)]
    table = spark.createDataFrame([(g, None if x is None else str(x)) for g, x in rows], "g string, x string").withColumn("x", F.col("x").cast("decimal(20,6)"))
    want = {g: statistics.median(x for k, x in rows if k == g) for g in ("a", "b", None, "one")}
    assert {r.g: float(r.median) for r in MSG.exact_median(table, ["g"], "x").collect()} == pytest.approx(want)


def test_threads_and_history_join_by_key(spark):
    """The root of a thread, which names itself, counts once; history reaches back exactly a week."""
    now = 1775601600
    at = lambda x: f"{now + x}.000100"
    pool = spark.createDataFrame([("C1", at(-604_800), None), ("C1", at(-604_801), None), ("C1", at(-99), at(-99)), ("C1", at(-5), at(-99)), ("C1", at(0), at(-99)),
                                  ("C1", at(1), at(-99)), ("C2", at(-5), at(-99)), ("C1", "soon", at(-99))], "channel string, ts string, thread_ts string")
    pool = pool.selectExpr("*", "'u' user", "null bot_id", "null subtype", "'' text", "null files")
    triggers = spark.createDataFrame([("C1", at(0), at(-99)), ("C1", at(-5), "")], "trigger_channel string, trigger_ts string, raw_thread_ts string")
    sections = MSG.context_sections(triggers, pool)
    got = sorted((r.trigger_ts, r.section, r.ts) for r in sections.collect())
    history = [(at(0), "history", at(x)) for x in (-604_800, -99, -5, 0)] + [(at(-5), "history", at(x)) for x in (-604_800, -604_801, -99, -5)]
    assert got == sorted(history + [(at(0), "thread", x) for x in (at(-99), at(-5), at(0), at(1), "soon")])
    assert " OR " not in sections._jdf.queryExecution().optimizedPlan().toString()


def test_appending_reads_only_the_months_offered_and_needs_the_key(spark):
    folder = _chat(spark, [_m("D1", f"{1775001600 + 86_400 * d}.000100", text="x") for d in (0, 40, 80)] + [_m("D1", "soon", text="y")])
    t, root, key = MJ.tables(spark, folder), ST.new_run_dir(spark, "test-months"), "k" * 32
    MJ.ingest(t.raw_messages, t.chat_users, f"{root}/log", key, f"{root}/s1")
    log = spark.read.schema(MESSAGE_LOG).parquet(f"{root}/log")
    part = MSG.same_months(log, t.raw_messages.where("ts < '1775100000'"))
    assert len(part.inputFiles()) >= 1 and [r.month for r in part.select("month").distinct().collect()] == ["202604"]
    assert re.search(r"PartitionFilters: \[[^\]]*month", part._jdf.queryExecution().executedPlan().toString())
    assert MSG.same_months(log, t.raw_messages).count() == 4
    assert MJ.ingest(t.raw_messages, t.chat_users, f"{root}/log", key, f"{root}/s2").count() == 0
    with pytest.raises(Exception, match="AES|decrypt|Tag"):
        MJ.read_message_log(spark, f"{root}/log", "w" * 32).collect()
