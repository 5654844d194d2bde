"""Structured Streaming versions of enrolment, hourly subscription counts and message ingest.

Each stream reads its log as files in stored order. Hourly counts and messages apply their batch
twin inside ``foreachBatch``; the stored table is the state, so a redelivery or a late row of any age
is caught by an anti-join against the days or months it concerns, and a replayed batch appends
nothing twice. Enrolment waits until a run has read everything, since a late row can move a first day.
Progress is kept in a checkpoint folder, so a stopped stream resumes where it left off.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.operators import enrolment as E
from cohortflow.operators import messages as MSG
from cohortflow.plans.pipeline import single_scope_run
from cohortflow.schemas import MESSAGE_LOG
from cohortflow.settings import Settings
from cohortflow.sinks import storage as ST
from cohortflow.sources.tables import Tables, read_stream


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, base_dir)


def _run_stream(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ---------------------------------------------------------------- enrolment
FIRST_SCHEMA = ("scope_id int, exp_id long, client string, segment string, dt date, unified_id long, variation int, "
                "f struct<datetime:timestamp,rights:long,user_id:long,payment_account_id:long,country:string,auth:int>")


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (a short listing on the Spark driver)."""
    if not ST.exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def _numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    """Ascending numbers of the complete ``name=<number>`` folders in ``path``."""
    found = [n for n in _children(spark, path) if n.startswith(f"{name}=")]
    return sorted(int(n.split("=")[1]) for n in found if ST.exists(spark, os.path.join(path, n, "_SUCCESS")))


def enrolment_stream(spark: SparkSession, base_dir: str, root: str, exp_id: int, client: str,
                     settings: Settings = S.DEFAULTS, max_files_per_trigger: int | None = None) -> str:
    """Bring the enrolment table at ``root``/enrolments up to date with a stream of app events.

    A run reads what is there when it starts. Each batch only stores its first exposures (the
    earliest event per day, person and variation) under its batch id, so a repeated batch replaces
    itself. Once all batches are read, the run merges them with what earlier runs left and enrols
    people who have no enrolment yet, on their first day. So neither the split into batches nor late
    rows change anything, and nobody enrolled by an earlier run is revised. A run that stopped is
    taken up again where it was.

    First exposures of people who did not enrol are kept in one folder for the next run.
    """
    t = _tables(spark, base_dir)
    run = single_scope_run(t, exp_id, client, settings)
    scopes = run.scopes()
    from cohortflow.plans.jobs import _enrolment_schema, append_new_people
    batches, waiting, target = (os.path.join(root, name) for name in ("batches", "waiting", "enrolments"))
    keys = ["scope_id", "exp_id", "client", "segment", "dt", "unified_id", "variation"]

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = E.exposure_rows(batch, run.plan, scopes, E.APP, True, [client])
        attrs = F.struct("datetime", "rights", "user_id", "payment_account_id", "country", "auth")
        rows.groupBy(*keys).agg(F.min(attrs).alias("f")).write.mode("overwrite").parquet(os.path.join(batches, f"batch={batch_id}"))

    stream = read_stream(spark, base_dir, "app_events", max_files_per_trigger)
    _run_stream(stream, store, os.path.join(root, "checkpoint"), f"enrolment_{exp_id}_{client}")

    before = _numbers(spark, waiting, "upto")[-1:]
    new = [n for n in _numbers(spark, batches, "batch") if not before or n > before[0]]
    paths = [os.path.join(waiting, f"upto={n}") for n in before] + [os.path.join(batches, f"batch={n}") for n in new]
    first = spark.read.schema(FIRST_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], FIRST_SCHEMA)
    merged = first.groupBy(*keys).agg(F.min("f").alias("f"))
    daily = (merged.where(F.to_date(F.col("f.datetime")) == F.col("dt"))
             .select(*keys, F.unix_seconds("f.datetime").alias("exp_start_dt"), "f.rights", "f.user_id",
                     "f.payment_account_id", "f.country", "f.auth"))
    append_new_people(E.enrol_first_day(E.daily_segment_filter(daily, run.plan, scopes)), target)
    if new:
        enrolled = spark.read.schema(_enrolment_schema()).parquet(target)
        E.exclude_enrolled(merged, enrolled).select(*merged.columns).write.mode("overwrite").parquet(os.path.join(waiting, f"upto={new[-1]}"))
    return target


def stream_enrolment(spark, base_dir, exp_id: int = 3056, client: str = "NXT_IOS",
                     settings: Settings = S.DEFAULTS) -> DataFrame:
    from cohortflow.plans.jobs import read_enrolments
    root = ST.new_run_dir(spark, "stream_enrolment")
    target = enrolment_stream(spark, base_dir, root, exp_id, client, settings)
    return read_enrolments(spark, target, exp_id, client, S.DEFAULT_SEGMENT)


# ---------------------------------------------------------------- hourly subscriptions
KEYS_SCHEMA = "hour timestamp, platform string, subscription_id string, product_code string, day date"


def hourly_stream(spark: SparkSession, base_dir: str, root: str, max_files_per_trigger: int | None = None) -> str:
    """Distinct new subscriptions per hour and platform, kept current from the billing stream.

    Each batch appends the (hour, platform, subscription) keys not stored yet, then
    rewrites the counts of the days it touched, so every hour always shows its final
    count so far and late rows still count in their hour.
    """
    keys_path, counts_path = os.path.join(root, "keys"), os.path.join(root, "hourly")

    def handle(batch: DataFrame, batch_id: int) -> None:
        keys = (batch.where((F.col("event") == "Subscribed") & F.col("subscription_id").isNotNull()
                            & (F.col("subscription_id") != ""))
                .select(F.date_trunc("hour", "datetime").alias("hour"), "platform", "subscription_id",
                        "product_code")
                .withColumn("day", F.to_date("hour")).distinct())
        # Days this batch touches: recounted even when a replayed batch adds no key.
        days = [r["day"] for r in keys.select("day").distinct().collect()]
        if ST.exists(spark, keys_path):
            stored = spark.read.schema(KEYS_SCHEMA).parquet(keys_path).where(F.col("day").isin(*days))
            keys = keys.join(stored, ["hour", "platform", "subscription_id", "product_code", "day"], "left_anti")
        staging = os.path.join(root, f"staging-{batch_id}")
        keys.write.mode("overwrite").parquet(staging)
        new = spark.read.schema(KEYS_SCHEMA).parquet(staging)
        new.write.mode("append").partitionBy("day").parquet(keys_path)
        if not days:
            return
        touched = spark.read.schema(KEYS_SCHEMA).parquet(keys_path).where(F.col("day").isin(*days))
        counts = (touched.groupBy("hour", "platform", "day")
                  .agg(F.count_distinct(F.struct("subscription_id", "product_code")).alias("subscription_cnt")))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(counts_path))

    stream = read_stream(spark, base_dir, "subscription_events", max_files_per_trigger)
    _run_stream(stream, handle, os.path.join(root, "checkpoint"), "hourly_subscriptions")
    return counts_path


def stream_hourly_subscriptions(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    _tables(spark, base_dir)
    root = ST.new_run_dir(spark, "stream_hourly_subscriptions")
    path = hourly_stream(spark, base_dir, root)
    end = settings.as_of_epoch
    if not ST.exists(spark, path):
        return spark.createDataFrame([], "dt timestamp, platform string, subscription_cnt bigint")
    return (spark.read.schema("hour timestamp, platform string, subscription_cnt bigint, day date").parquet(path)
            .where(F.unix_seconds("hour") + 3600 <= F.lit(end))
            .select(F.col("hour").alias("dt"), "platform", F.col("subscription_cnt").cast("long")))


# ---------------------------------------------------------------- messages
def message_stream(spark: SparkSession, base_dir: str, root: str, key: str,
                   max_files_per_trigger: int | None = None) -> str:
    """Ingest raw chat events from a stream into the log at ``root``/messages once per key."""
    t = _tables(spark, base_dir)
    users = t.chat_users
    log_path = os.path.join(root, "messages")
    ST.create_if_absent(spark, log_path, MESSAGE_LOG, ["month"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.withColumn("_order", F.struct(F.lit(batch_id).alias("b"), F.col("_file").alias("f"),
                                                      F.col("_row").alias("i"))).drop("_file", "_row")
        stored = MSG.same_months(spark.read.schema(MESSAGE_LOG).parquet(log_path), batch)
        fresh = MSG.new_messages(MSG.message_normalize(ordered, users), stored).drop("_order")
        staging = os.path.join(root, f"staging-{batch_id}")
        MSG.to_stored(fresh, key).write.mode("overwrite").parquet(staging)
        spark.read.schema(MESSAGE_LOG).parquet(staging).write.mode("append").partitionBy("month").parquet(log_path)

    stream = (read_stream(spark, base_dir, "raw_messages", max_files_per_trigger)
              .withColumn("_file", F.col("_metadata.file_path"))
              .withColumn("_row", F.col("_metadata.row_index")))
    _run_stream(stream, handle, os.path.join(root, "checkpoint"), "message_ingest")
    return log_path


def stream_message_dedup(spark, base_dir) -> DataFrame:
    root = ST.new_run_dir(spark, "stream_message_dedup")
    key = MSG.message_key(spark)
    path = message_stream(spark, base_dir, root, key)
    return MSG.read_log(spark.read.schema(MESSAGE_LOG).parquet(path), key)
