"""Runnable jobs of the chat message log: each takes a Spark session and the folder holding
the raw chat events, and returns a DataFrame. Jobs that store the log write it under the
session's checkpoint folder, in a fresh sub-folder per run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import messages as MSG
from cohortflow.schemas import MESSAGE_LOG
from cohortflow.sinks import storage as ST
from cohortflow.sources.tables import Tables


def tables(spark: SparkSession, base_dir: str) -> Tables:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, base_dir)


# ---------------------------------------------------------------- library steps
def ingest(raw: DataFrame, users: DataFrame, log_path: str, key: str, staging_path: str) -> DataFrame:
    """Append the first delivery of every key the log at ``log_path`` lacks; return those rows.

    New rows are first written to ``staging_path`` (which also cuts the plan's lineage),
    then appended to the log partitioned by month. Re-running appends nothing. Only the months
    that ``raw`` holds are read from the log.
    """
    spark = raw.sparkSession
    ST.create_if_absent(spark, log_path, MESSAGE_LOG, ["month"])
    stored = MSG.same_months(spark.read.schema(MESSAGE_LOG).parquet(log_path), raw)
    fresh = MSG.new_messages(MSG.message_normalize(raw, users), stored).drop("_order")
    MSG.to_stored(fresh, key).write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.schema(MESSAGE_LOG).parquet(staging_path)
    staged.write.mode("append").partitionBy("month").parquet(log_path)
    return MSG.read_log(spark.read.schema(MESSAGE_LOG).parquet(staging_path), key)


def read_message_log(spark: SparkSession, log_path: str, key: str) -> DataFrame:
    return MSG.read_log(spark.read.schema(MESSAGE_LOG).parquet(log_path), key)


def logical_log(raw: DataFrame, users: DataFrame) -> DataFrame:
    """The log's rows as ingest would store them, without writing (text in the clear)."""
    return MSG.first_delivery(MSG.message_normalize(raw, users)).drop("_order")


def agent_triggers(log: DataFrame, heartbeats: DataFrame, raw_pool: DataFrame) -> DataFrame:
    """Unanswered messages classified as questions for the agent, with their raw thread stamp."""
    backlog = MSG.unanswered(log, heartbeats)
    labels = MSG.classify(log).where(F.col("label") == "agent")
    trig = backlog.join(labels, MSG.KEY).select(F.col("channel_id").alias("trigger_channel"),
                                                F.col("message_ts").alias("trigger_ts"))
    pool = raw_pool.select(F.col("channel").alias("trigger_channel"), F.col("ts").alias("trigger_ts"),
                           F.col("thread_ts").alias("raw_thread_ts"))
    return trig.join(pool, ["trigger_channel", "trigger_ts"], "left")


# ---------------------------------------------------------------- jobs
def message_normalize(spark, base_dir) -> DataFrame:
    t = tables(spark, base_dir)
    return MSG.message_normalize(t.raw_messages, t.chat_users).drop("_order")


def message_text_crypto(spark, base_dir) -> DataFrame:
    t = tables(spark, base_dir)
    return MSG.text_crypto_check(MSG.message_normalize(t.raw_messages, t.chat_users), MSG.message_key(spark))


def message_ingest(spark, base_dir) -> DataFrame:
    t = tables(spark, base_dir)
    run = ST.new_run_dir(spark, "message_ingest")
    key = MSG.message_key(spark)
    log = os.path.join(run, "messages")
    ingest(t.raw_messages, t.chat_users, log, key, os.path.join(run, "staging-1"))
    return read_message_log(spark, log, key)


def unanswered_messages(spark, base_dir) -> DataFrame:
    t = tables(spark, base_dir)
    return MSG.unanswered(logical_log(t.raw_messages, t.chat_users), t.heartbeats)


def message_classify(spark, base_dir) -> DataFrame:
    t = tables(spark, base_dir)
    return MSG.classify(logical_log(t.raw_messages, t.chat_users))


def bot_response_times(spark, base_dir) -> DataFrame:
    """Per day and kind of request, how many user messages the bot answered and how long people waited."""
    t = tables(spark, base_dir)
    log = logical_log(t.raw_messages, t.chat_users)
    return MSG.response_times(log, MSG.classify(log))


def _context_parts(t: Tables):
    log = logical_log(t.raw_messages, t.chat_users)
    pool = MSG.raw_pool(t.raw_messages)
    triggers = agent_triggers(log, t.heartbeats, pool)
    sections = MSG.context_sections(triggers, pool)
    return triggers, sections


def message_context(spark, base_dir) -> DataFrame:
    t = tables(spark, base_dir)
    _, sections = _context_parts(t)
    return MSG.context_rows(sections, t.chat_users).drop("_tsn")


def message_attachments(spark, base_dir) -> DataFrame:
    t = tables(spark, base_dir)
    _, sections = _context_parts(t)
    return MSG.attachments(sections)


def message_transcript(spark, base_dir) -> DataFrame:
    t = tables(spark, base_dir)
    triggers, sections = _context_parts(t)
    return MSG.transcript(MSG.context_rows(sections, t.chat_users), triggers)


def message_catchup(spark, base_dir) -> DataFrame:
    """The backlog after a restart: unanswered messages with labels and context sizes, written to a table."""
    t = tables(spark, base_dir)
    run = ST.new_run_dir(spark, "message_catchup")
    key = MSG.message_key(spark)
    log_path = os.path.join(run, "messages")
    ingest(t.raw_messages, t.chat_users, log_path, key, os.path.join(run, "staging-1"))
    log = read_message_log(spark, log_path, key)
    backlog = MSG.unanswered(log, t.heartbeats)
    labels = MSG.classify(log)
    pool = MSG.raw_pool(t.raw_messages)
    triggers = agent_triggers(log, t.heartbeats, pool)
    sizes = (MSG.context_rows(MSG.context_sections(triggers, pool), t.chat_users)
             .groupBy(F.col("trigger_channel").alias("channel_id"), F.col("trigger_ts").alias("message_ts"))
             .agg(F.count(F.lit(1)).alias("n_context")))
    out = (backlog.join(labels, MSG.KEY, "left").join(sizes, MSG.KEY, "left")
           .withColumn("n_context", F.when(F.col("label") == "agent", F.coalesce("n_context", F.lit(0)))
                       .otherwise(F.lit(0)).cast("long"))
           .select("channel_id", "channel_type", "thread_ts", "message_ts", "message_dt", "user_id", "user_name",
                   "text", "label", "arg", "n_context"))
    backlog_path = os.path.join(run, "backlog")
    out.write.mode("errorifexists").parquet(backlog_path)
    return spark.read.schema(out.schema).parquet(backlog_path).orderBy("message_dt", "channel_id", "message_ts")
