"""Stand-alone reports: hourly new subscriptions, exit-survey free text and the ids of each payer."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.operators.identities import account_uses, payers
from cohortflow.settings import Settings
from cohortflow.sources.tables import Tables

REPORT_PLATFORMS = ("NXT_IOS", "NXT_ANDROID", "NX_WEB")


def tables(spark: SparkSession, base_dir: str) -> Tables:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, base_dir)


def hourly_subscriptions_frame(subscription_events: DataFrame, as_of: _dt.datetime, days_before: int = 7,
                               platforms=REPORT_PLATFORMS) -> DataFrame:
    """Distinct new subscriptions per completed hour and platform, empty hours as zero.

    Hours are H - k for k = 1 .. 24 * days_before, H being ``as_of`` truncated to the hour;
    with days_before = 0, the completed hours of H's day so far.
    """
    spark = subscription_events.sparkSession
    top = as_of.astimezone(S.UTC).replace(minute=0, second=0, microsecond=0)
    n_hours = 24 * days_before if days_before > 0 else top.hour
    top_epoch = int(top.timestamp())
    spine = (spark.range(1, n_hours + 1)
             .select(F.timestamp_seconds(F.lit(top_epoch) - F.col("id") * 3600).alias("dt"),
                     F.explode(F.array(*[F.lit(p) for p in platforms])).alias("platform")))
    if n_hours == 0:
        return spine.withColumn("subscription_cnt", F.lit(0).cast("long"))
    lo, hi = top_epoch - n_hours * 3600, top_epoch
    subs = (subscription_events
            .where((F.col("event") == "Subscribed") & F.col("platform").isin(*platforms)
                   & F.col("subscription_id").isNotNull() & (F.col("subscription_id") != "")
                   & (F.col("datetime") >= F.timestamp_seconds(F.lit(lo)))
                   & (F.col("datetime") < F.timestamp_seconds(F.lit(hi))))
            .select(F.date_trunc("hour", "datetime").alias("dt"), "platform", "subscription_id", "product_code")
            .groupBy("dt", "platform")
            .agg(F.count_distinct(F.struct("subscription_id", "product_code")).alias("subscription_cnt")))
    return (spine.join(subs, ["dt", "platform"], "left")
            .select("dt", "platform", F.coalesce("subscription_cnt", F.lit(0)).cast("long").alias("subscription_cnt")))


def hourly_subscriptions(spark, base_dir, days_before: int = 7, settings: Settings = S.DEFAULTS) -> DataFrame:
    return hourly_subscriptions_frame(tables(spark, base_dir).subscription_events, settings.as_of, days_before)


def exit_survey_free_text(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    """Yesterday's free-text answers to the 'other reason' option, exported duplicates kept."""
    day = settings.as_of_date - _dt.timedelta(days=1)
    survey = tables(spark, base_dir).exit_survey
    text = F.col("other_answer")
    return (survey.where((F.col("answer") == 7) & (F.to_date("date_created") == F.lit(day))
                         & text.isNotNull() & (text != "") & (text != '"null"'))
            .select("other_answer"))


def linked_identities(spark, base_dir) -> DataFrame:
    """Which ids on phones, web and billing belong to one payer, so that purchases under one can be credited to another."""
    t = tables(spark, base_dir)
    return payers(account_uses(t.app_events, t.web_events, t.subscription_events))
