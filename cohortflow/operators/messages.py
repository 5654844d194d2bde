"""The chat message log: normalising raw chat events, encrypting text, de-duplicated
ingest, the unanswered backlog, command classification and context assembly.

Raw events keep their stored order through ``_metadata`` (file and row index), so
"first delivery wins" is a grouped ``min`` rather than an order-dependent loop.
Text is stored only encrypted with AES-GCM; the key joins in from a one-row table, so
it never appears as a literal in a logged plan.
"""

from __future__ import annotations

import functools
import secrets
import sys
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.functions.columns import join_null_safe

MESSAGE_COLUMNS = ["channel_id", "channel_type", "thread_ts", "message_ts", "message_dt", "user_id", "user_name",
                   "is_bot", "bot_user_id", "reply_to_message_ts", "text", "text_sha256"]
KEY = ["channel_id", "message_ts"]
EDIT_SUBTYPES = ("message_changed", "message_deleted")

_process_key: str | None = None


def message_key(spark: SparkSession) -> str:
    """The session's ``spark.cohortflow.messageKey``, or one per process for logs that no other process reads."""
    global _process_key
    key = spark.conf.get("spark.cohortflow.messageKey", None)
    if key:
        return key
    if _process_key is None:
        _process_key = secrets.token_hex(16)
    return _process_key


def _key_frame(spark: SparkSession, key: str) -> DataFrame:
    return spark.createDataFrame([(1, key)], "_k int, _key string")


def with_key(df: DataFrame, key: str) -> DataFrame:
    """Attach the key as a column through a one-row broadcast table (equi-join on a constant)."""
    return (df.withColumn("_k", F.lit(1))
            .join(F.broadcast(_key_frame(df.sparkSession, key)), "_k").drop("_k"))


def encrypt(text: Column) -> Column:
    return F.base64(F.aes_encrypt(text, F.col("_key"), F.lit("GCM")))


def decrypt(token: Column) -> Column:
    return F.try_aes_decrypt(F.unbase64(token), F.col("_key"), F.lit("GCM")).cast("string")


def stored_order(raw: DataFrame) -> DataFrame:
    """Add ``_order`` = (file, row index), the order rows were stored in."""
    if "_order" in raw.columns:
        return raw
    return raw.withColumn("_order", F.struct(F.col("_metadata.file_path").alias("f"),
                                             F.col("_metadata.row_index").alias("i")))


def ts_number(ts: Column) -> Column:
    """A message stamp as decimal seconds; null if it is no number or no time between the years 1 and 9999."""
    number = ts.try_cast("decimal(20,6)")
    return F.when(number.between(-62135596800, 253402300799), number)


def ts_seconds(ts: Column) -> Column:
    return F.floor(ts_number(ts)).cast("long")


def _month(message_dt: Column) -> Column:
    return F.date_format(message_dt, "yyyyMM")


def same_months(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """The part of the stored log that can hold the keys of ``raw``: a stamp decides its month, so few partitions are read."""
    months = [r["m"] for r in raw.select(_month(F.timestamp_seconds(ts_seconds(F.col("ts")))).alias("m")).distinct().collect()]
    found = F.col("month").isin(*[m for m in months if m is not None])
    return stored.where(found | F.col("month").isNull() if None in months else found)


def user_label(users: DataFrame) -> DataFrame:
    """Display name of each chat user: first non-empty of display, real and login name, else the id."""
    def ne(c):
        return F.when(F.col(c) != "", F.col(c))
    return users.select(F.col("id").alias("_uid"),
                        F.coalesce(ne("display_name"), ne("real_name"), ne("name"), F.col("id")).alias("_label"))


def message_normalize(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Shape raw chat events into message-log rows; repeats are kept (with ``_order``)."""
    raw = stored_order(raw)
    has_bot = F.col("bot_id").isNotNull() & (F.col("bot_id") != "")
    kept = raw.where(F.col("channel").isNotNull() & (F.col("channel") != "")
                     & F.col("ts").isNotNull() & (F.col("ts") != "")
                     & (has_bot | F.col("subtype").isNull() | (F.col("subtype") == "")))
    first = F.substring("channel", 1, 1)
    ctype = (F.when(first == "D", "dm").when(first == "C", "channel").when(first == "G", "private_or_mpim")
             .otherwise("unknown"))
    joined = kept.join(user_label(users), kept["user"] == F.col("_uid"), "left")
    name = (F.when(has_bot, F.lit(S.BOT_USER_NAME)).when(F.col("user").isNull(), F.lit("unknown_user"))
            .otherwise(F.coalesce(F.col("_label"), F.col("user"))))
    text = F.coalesce(F.col("text"), F.lit(""))
    return joined.select(
        F.col("channel").alias("channel_id"), ctype.alias("channel_type"),
        F.when(F.col("thread_ts").isNull() | (F.col("thread_ts") == ""), F.col("ts"))
         .otherwise(F.col("thread_ts")).alias("thread_ts"),
        F.col("ts").alias("message_ts"),
        F.timestamp_seconds(ts_seconds(F.col("ts"))).alias("message_dt"),
        F.when(has_bot, F.col("bot_id")).otherwise(F.coalesce(F.col("user"), F.lit(""))).alias("user_id"),
        name.alias("user_name"),
        F.when(has_bot, 1).otherwise(0).alias("is_bot"),
        F.when(has_bot, F.col("bot_id")).otherwise(F.lit("")).alias("bot_user_id"),
        F.coalesce(F.col("reply_to_ts"), F.lit("")).alias("reply_to_message_ts"),
        text.alias("text"),
        F.sha2(text, 256).alias("text_sha256"),
        "_order",
    )


def first_delivery(rows: DataFrame, key=KEY) -> DataFrame:
    """One row per key: the earliest in stored order (a grouped min, combined map-side)."""
    cols = [c for c in rows.columns if c not in key and c != "_order"]
    agg = rows.groupBy(*key).agg(F.min(F.struct("_order", *cols)).alias("_m"))
    return agg.select(*key, *[F.col(f"_m.{c}").alias(c) for c in cols], F.col("_m._order").alias("_order"))


def text_crypto_check(normalized: DataFrame, key: str) -> DataFrame:
    """Encrypt each text and check the round trip and that a changed token is rejected."""
    enc = with_key(normalized, key).withColumn("text_encrypted", encrypt(F.col("text")))
    tok = F.col("text_encrypted")
    second = F.substring(tok, 2, 1)
    tampered = F.concat(F.substring(tok, 1, 1), F.when(second == "A", "B").otherwise("A"),
                        F.expr("substring(text_encrypted, 3)"))
    return enc.select(
        "channel_id", "message_ts", "text_encrypted",
        F.coalesce(decrypt(tok) == F.col("text"), F.lit(False)).alias("decrypts_ok"),
        decrypt(tampered).isNull().alias("tamper_rejected"))


def to_stored(rows: DataFrame, key: str) -> DataFrame:
    """Log rows as stored: text only encrypted, with a month partition and the write time."""
    enc = with_key(rows, key)
    return enc.select(
        *[c for c in MESSAGE_COLUMNS if c != "text" and c != "text_sha256"],
        encrypt(F.col("text")).alias("text_encrypted"), "text_sha256",
        F.current_timestamp().alias("created_at"),
        _month(F.col("message_dt")).alias("month"))


def read_log(stored: DataFrame, key: str) -> DataFrame:
    """The stored log with text decrypted; another key than the log's raises an error."""
    dec = with_key(stored, key)
    return dec.select(*[c for c in MESSAGE_COLUMNS if c != "text" and c != "text_sha256"],
                      F.aes_decrypt(F.unbase64("text_encrypted"), F.col("_key"), F.lit("GCM")).cast("string").alias("text"),
                      "text_sha256", "created_at") \
        .select(*MESSAGE_COLUMNS, "created_at")


def new_messages(candidates: DataFrame, stored: DataFrame | None) -> DataFrame:
    """First delivery of each key that the log does not hold yet."""
    first = first_delivery(candidates)
    if stored is not None:
        first = first.join(stored.select(*KEY), KEY, "left_anti")
    return first


def unanswered(log: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """User messages after the last heartbeat that no bot message in their channel replies to."""
    last = heartbeats.select(F.max("ts")).scalar()
    replies = (log.where(F.col("is_bot") == 1)
               .select("channel_id", F.col("reply_to_message_ts").alias("message_ts")).distinct())
    return (log.where((F.col("is_bot") == 0) & (F.col("message_dt") > last))
            .join(replies, KEY, "left_anti")
            .select("channel_id", "channel_type", "thread_ts", "message_ts", "message_dt", "user_id", "user_name",
                    "text")
            .orderBy("message_dt", "channel_id", "message_ts"))


@functools.lru_cache(maxsize=1)
def _unicode_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII counterpart, derived from the Unicode database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if ch.isdecimal() and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)



def ascii_integer(digits: Column) -> Column:
    """Decimal digits of any script as an integer in ASCII digits (leading zeros dropped)."""
    src, dst = _unicode_digit_map()
    ascii_digits = F.translate(digits, src, dst)
    return F.regexp_replace(ascii_digits, r"^0+(?=\d)", "")


def classify(log: DataFrame, owner: str = S.AGENT_OWNER_ID, mention: str = S.BOT_MENTION) -> DataFrame:
    """Label user messages: exp, reconnect, cleanup, batch, mb_user, agent or ignored; extract the argument."""
    t = F.regexp_replace(F.col("text"), r"(?U)^\s+|\s+$", "")
    p_exp = r"(?iU)^\s*exp\s*#\s*(\d+)\s*$"
    p_vpn = r"(?iU)^\s*vpn\s+reconnect\s*$"
    p_batch = r"(?iU)^\s*(nxm_exps|nxp_exps|nxg_exps)\s*$"
    p_mb = r"(?iU)^\s*mb\s+user\s+(\d+)\s*$"
    agent = ((t != "") & (F.col("user_id") == owner)
             & (F.col("channel_id").startswith("D") | F.lower(F.col("text")).contains(mention.lower())))
    label = (F.when(t.rlike(p_exp), "exp").when(t.rlike(p_vpn), "reconnect")
             .when(F.lower(t) == "clear_exp_temp_tables", "cleanup").when(t.rlike(p_batch), "batch")
             .when(t.rlike(p_mb), "mb_user").when(agent, "agent").otherwise("ignored"))
    arg = (F.when(label == "exp", ascii_integer(F.regexp_extract(t, p_exp, 1)))
           .when(label == "mb_user", ascii_integer(F.regexp_extract(t, p_mb, 1)))
           .when(label == "batch", F.lower(F.regexp_extract(t, p_batch, 1)))
           .otherwise(F.lit("")))
    return log.where(F.col("is_bot") == 0).select("channel_id", "message_ts", label.alias("label"), arg.alias("arg"))


def exact_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``median`` of a decimal column with six places; the mean of the two middle values of an even number.

    Groups may be of any size. Equal values are counted first; then whole seconds are ranked, and
    values only within the one or two seconds that hold the middle, which have a million at most.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n")).withColumn("_s", F.floor(value))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_s"))
    seconds = (counts.groupBy(*keys, "_s").agg(F.sum("n").alias("_n")).withColumn("_upto", upto)
               .withColumn("_all", F.sum("_n").over(Window.partitionBy(*keys))))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    holds = lambda rank, upto, n: (rank <= F.col(upto)) & (rank > F.col(upto) - F.col(n))
    middle = seconds.where((low <= F.col("_upto")) & (high > F.col("_upto") - F.col("_n")))
    near = join_null_safe(counts, middle, [*keys, "_s"], "inner")
    ranked = near.withColumn("_at", F.col("_upto") - F.col("_n") + F.sum("n").over(Window.partitionBy(*keys, "_s").orderBy(value)))
    pick = lambda rank: F.max(F.when(holds(rank, "_at", "n"), F.col(value)))
    return ranked.groupBy(*keys).agg(((pick(low) + pick(high)) / 2).alias("median"))


def response_times(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Per day and label: user messages, how many a bot answered in their channel, and the median and longest wait in seconds.

    A message waits for the earliest of its answers. Waits below 0, or with a stamp that is no
    number, don't count, but the message does as answered.
    """
    answers = (log.where((F.col("is_bot") == 1) & (F.col("reply_to_message_ts") != ""))
               .groupBy("channel_id", F.col("reply_to_message_ts").alias("message_ts"))
               .agg(F.min(ts_number(F.col("message_ts"))).alias("first"), F.lit(1).alias("answered")))
    wait = F.col("first") - ts_number(F.col("message_ts"))
    asked = (log.where(F.col("is_bot") == 0).join(labels, KEY).join(answers, KEY, "left")
             .select(F.to_date("message_dt").alias("day"), "label", "answered", F.when(wait >= 0, wait).cast("decimal(20,6)").alias("wait")))
    totals = asked.groupBy("day", "label").agg(F.count(F.lit(1)).alias("asked"), F.count("answered").alias("answered"), F.max("wait").alias("longest"))
    return (join_null_safe(totals, exact_median(asked, ["day", "label"], "wait"), ["day", "label"], "left")
            .select("day", "label", "asked", "answered", F.col("median").cast("double").alias("median_wait"), F.col("longest").cast("double").alias("longest_wait")))


def raw_pool(raw: DataFrame) -> DataFrame:
    """Raw events, one per (channel, ts), first delivery in stored order."""
    raw = stored_order(raw).where(F.col("channel").isNotNull() & F.col("ts").isNotNull())
    cols = [c for c in raw.columns if c not in ("channel", "ts", "_order", "_metadata")]
    agg = raw.groupBy("channel", "ts").agg(F.min(F.struct("_order", *cols)).alias("_m"))
    return agg.select("channel", "ts", *[F.col(f"_m.{c}").alias(c) for c in cols])


def context_sections(triggers: DataFrame, pool: DataFrame, history_limit: int = 120, thread_limit: int = 200,
                     lookback_seconds: int = S.WEEK) -> DataFrame:
    """History and thread sections per trigger, limits applied, before edit notices are dropped.

    ``triggers`` has trigger_channel, trigger_ts and raw_thread_ts. A trigger's candidates
    are one channel's messages of the last week (history) or of one thread, so each
    window partition holds at most those. History joins by channel and day, and threads by
    channel and thread, so a busy channel is spread over many tasks.
    """
    p = pool.withColumn("_tsn", ts_number(F.col("ts")))
    t = triggers.withColumn("_tn", ts_number(F.col("trigger_ts")))
    day = lambda x: F.floor(x / S.DAY).cast("long")
    days = t.withColumn("_day", F.explode(F.sequence(day(F.col("_tn") - lookback_seconds), day(F.col("_tn")))))
    hist = (days.join(p.withColumnRenamed("channel", "trigger_channel").withColumn("_day", day(F.col("_tsn"))), ["trigger_channel", "_day"])
            .where(F.col("_tsn").between(F.col("_tn") - lookback_seconds, F.col("_tn")))
            .withColumn("_r", F.row_number().over(
                Window.partitionBy("trigger_channel", "trigger_ts").orderBy(F.desc("_tsn"), F.desc("ts"))))
            .where(F.col("_r") <= history_limit).withColumn("section", F.lit("history")))
    # A message belongs to the thread it starts and to the one it is in; of the same name it counts once.
    member = p.withColumn("raw_thread_ts", F.explode(F.array_distinct(F.array_compact(F.array("ts", "thread_ts")))))
    thread = (t.where(F.col("raw_thread_ts") != "")
              .join(member.withColumnRenamed("channel", "trigger_channel"), ["trigger_channel", "raw_thread_ts"])
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy("trigger_channel", "trigger_ts").orderBy("_tsn", "ts")))
              .where(F.col("_r") <= thread_limit).withColumn("section", F.lit("thread")))
    cols = ["trigger_channel", "trigger_ts", "section", "ts", "_tsn", "user", "bot_id", "subtype", "text", "files"]
    return hist.select(*cols).unionByName(thread.select(*cols))


def context_rows(sections: DataFrame, users: DataFrame) -> DataFrame:
    """Context rows: edit and delete notices dropped, authors named, file counts added."""
    kept = sections.where(F.col("subtype").isNull() | ~F.col("subtype").isin(*EDIT_SUBTYPES))
    named = kept.join(user_label(users), kept["user"] == F.col("_uid"), "left")
    author_name = F.when(F.col("user").isNull(), F.lit("unknown_user")).otherwise(F.coalesce("_label", "user"))
    return named.select(
        "trigger_channel", "trigger_ts", "section", "ts",
        F.coalesce(F.col("user"), F.col("bot_id"), F.lit("unknown")).alias("author_id"),
        author_name.alias("author_name"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.coalesce(F.size("files"), F.lit(0)).cast("int").alias("n_files"),
        "_tsn")


def attachments(sections: DataFrame) -> DataFrame:
    """One row per file of every context message, duplicates kept; null fields read 'None'."""
    files = sections.where(F.col("files").isNotNull()).select(
        "trigger_channel", "trigger_ts", "section", "ts", F.explode("files").alias("f"))
    none = F.lit("None")
    return files.select("trigger_channel", "trigger_ts", "section", "ts",
                        F.coalesce(F.col("f.id"), none).alias("file_id"),
                        F.coalesce(F.col("f.name"), none).alias("name"),
                        F.coalesce(F.col("f.mimetype"), none).alias("mimetype"))


def transcript(context: DataFrame, triggers: DataFrame) -> DataFrame:
    """Each trigger's context as plain text: a section header, then '[ts] name (id): text' lines.

    The lines of one trigger are at most the two section limits, so collecting them per
    trigger is bounded. An empty section shows a placeholder line.
    """
    line = F.format_string("[%s] %s (%s): %s", F.col("ts"), F.col("author_name"), F.col("author_id"),
                           F.col("text"))
    per_section = context.groupBy("trigger_channel", "trigger_ts", "section").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_tsn"), F.col("ts"), line.alias("line")))).alias("lines"))
    rendered = per_section.select("trigger_channel", "trigger_ts", "section",
                                  F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("body"))
    sections = triggers.select("trigger_channel", "trigger_ts",
                               F.explode(F.array(F.lit("history"), F.lit("thread"))).alias("section"))
    full = sections.join(rendered, ["trigger_channel", "trigger_ts", "section"], "left")
    body = F.coalesce(F.col("body"), F.lit("(no messages)"))
    titled = full.select("trigger_channel", "trigger_ts", "section",
                         F.concat(F.when(F.col("section") == "history", "## Recent channel history")
                                  .otherwise("## Thread"), F.lit("\n"), body).alias("part"))
    return (titled.groupBy("trigger_channel", "trigger_ts")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("section", "part"))),
                                          lambda x: x["part"]), "\n\n").alias("transcript")))
