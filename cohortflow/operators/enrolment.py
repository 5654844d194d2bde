"""Enrolment: scanning exposure events, first exposure per day, and first-day enrolment.

All operators carry the scope columns (scope_id, exp_id, client, segment), so one plan
serves a single experiment or every experiment of the catalog. Event logs are read
once; the date range and the client and event lists reach the Parquet scan as
literal filters, and the scope table joins by broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.functions.columns import epoch, rights_mask_ok, utc_date, variation_at
from cohortflow.plans.scopes import ScopePlan
from cohortflow.schemas import EVENT_COLUMNS

SCOPE = ["scope_id", "exp_id", "client", "segment"]
DAILY_COLUMNS = ["dt", "unified_id", "variation", "exp_start_dt", "rights", "user_id",
                 "payment_account_id", "country", "auth"]
ENROLMENT_COLUMNS = ["exp_id", "client", "segment", "unified_id", "variation", "exp_start_dt", "rights",
                     "user_id", "payment_account_id", "country", "auth"]

APP, WEB, MOBILE_WEB = "app", "web", "mobile_web"


def scan_exposure_events(events: DataFrame, window_start: int | None, window_end: int | None,
                         client: str) -> DataFrame:
    """One client's raw events inside a window (epoch seconds, both ends inclusive), unchanged."""
    if window_start is None or window_end is None:
        return events.select(*EVENT_COLUMNS).limit(0)
    d0 = _dt.datetime.fromtimestamp(window_start, S.UTC).date()
    d1 = _dt.datetime.fromtimestamp(window_end, S.UTC).date()
    return (events
            .where(F.col("date").between(F.lit(d0), F.lit(d1)) & (F.col("source") == client)
                   & (F.col("unified_id") > 0)
                   & F.col("datetime").between(F.timestamp_seconds(F.lit(window_start)),
                                               F.timestamp_seconds(F.lit(window_end))))
            .select(*EVENT_COLUMNS))


def exposure_rows(events: DataFrame, plan: ScopePlan, scopes: DataFrame, kind: str = APP,
                  apply_uwf: bool = True, clients: list[str] | None = None,
                  by_partition_date: bool = True) -> DataFrame:
    """Qualifying exposure events of every scope, tagged with scope, date and variation.

    ``kind`` is 'app', 'web' (desktop, platform 1) or 'mobile_web' (platform above 1). Web
    rows of 'App Install' pass the start-event and event-predicate tests but are marked
    ``is_install`` so that they never count as exposure.
    """
    rng = plan.event_date_range()
    web = kind in (WEB, MOBILE_WEB)
    if rng is None or not plan.scopes:
        return _empty_exposure(events, web)
    clients = clients if clients is not None else plan.clients()
    if not clients:
        return _empty_exposure(events, web)
    if by_partition_date:
        in_range = F.col("date").between(F.lit(rng[0]), F.lit(rng[1]))
    else:
        starts = [sc.window_start for sc in plan.scopes if sc.window_start is not None]
        ends = [sc.window_end for sc in plan.scopes if sc.window_end is not None]
        in_range = F.col("datetime").between(F.timestamp_seconds(F.lit(min(starts))),
                                             F.timestamp_seconds(F.lit(max(ends))))
    ev = events.where(in_range & (F.col("unified_id") > 0) & F.col("source").isin(*clients))
    wanted = plan.start_events() + ([S.INSTALL_EVENT] if web else [])
    ev = ev.where(F.col("event").isin(*wanted)) if wanted else ev.limit(0)
    if kind == WEB:
        ev = ev.where(F.col("platform") == 1)
    elif kind == MOBILE_WEB:
        ev = ev.where(F.col("platform") > 1)
    if not web:
        ev = ev.withColumn("platform", F.lit(None).cast("int"))
    else:
        ev = ev.withColumn("payment_account_id", F.lit(0).cast("long"))
    # The generic start event names its experiment in item_id; other events may expose
    # the person to any experiment in their array.
    ev = ev.withColumn("eid", F.explode(
        F.when(F.col("event") == S.GENERIC_START_EVENT, F.array("item_id"))
         .otherwise(F.array_distinct("experiment_ids"))))
    sc = F.broadcast(scopes.select(*SCOPE, "start_event", "window_start", "window_end", "uwf_id"))
    joined = ev.join(sc, (F.col("eid") == F.col("exp_id")) & (F.col("source") == F.col("client")))
    is_install = (F.col("event") == S.INSTALL_EVENT) if web else F.lit(False)
    start_ok = (F.col("event") == F.col("start_event")) & (
        (F.col("start_event") != S.GENERIC_START_EVENT) | (F.col("item_id") == F.col("exp_id")))
    uwf = plan.predicate("uwf") if apply_uwf else F.lit(True)
    variation = variation_at(F.col("exp_id"))
    return (joined
            .where(F.col("datetime").between(F.timestamp_seconds("window_start"),
                                             F.timestamp_seconds("window_end"))
                   & (F.col("date").between(utc_date("window_start"), utc_date("window_end"))
                      if by_partition_date else F.lit(True)))
            .withColumn("variation", variation)
            .where((F.col("variation") > 0) & (is_install | (start_ok & uwf)))
            .select(*SCOPE, F.col("date").alias("dt"), "datetime", "unified_id", "variation", "rights",
                    "user_id", "payment_account_id", "country", "auth", "item_id",
                    is_install.alias("is_install")))


def _empty_exposure(events: DataFrame, web: bool) -> DataFrame:
    spark = events.sparkSession
    schema = ("scope_id int, exp_id long, client string, segment string, dt date, datetime timestamp, "
              "unified_id long, variation int, rights long, user_id long, payment_account_id long, "
              "country string, auth int, item_id long, is_install boolean")
    return spark.createDataFrame([], schema)


def first_exposure(rows: DataFrame, web: bool = False) -> DataFrame:
    """Per scope, day, person and variation: the earliest exposure and its attributes.

    Ties at the earliest time go to the smallest attribute tuple (null country first).
    A group is kept only when its earliest exposure falls on its partition date. On the
    web the payment account comes from the group's earliest 'App Install' row.
    """
    keys = [*SCOPE, "dt", "unified_id", "variation"]
    attrs = F.struct("datetime", "rights", "user_id", "payment_account_id", "country", "auth")
    if not web:
        agg = rows.groupBy(*keys).agg(F.min(attrs).alias("f"))
        account = F.col("f.payment_account_id")
    else:
        agg = rows.groupBy(*keys).agg(
            F.min(F.when(~F.col("is_install"), attrs)).alias("f"),
            F.min(F.when(F.col("is_install"), F.struct("datetime", "item_id"))).alias("inst"))
        account = F.coalesce(F.col("inst.item_id"), F.lit(0).cast("long"))
    return (agg.where(F.col("f").isNotNull() & (F.to_date(F.col("f.datetime")) == F.col("dt")))
            .select(*keys, epoch(F.col("f.datetime")).alias("exp_start_dt"), F.col("f.rights").alias("rights"),
                    F.col("f.user_id").alias("user_id"), account.alias("payment_account_id"),
                    F.col("f.country").alias("country"), F.col("f.auth").alias("auth")))


def daily_segment_filter(daily: DataFrame, plan: ScopePlan, scopes: DataFrame, compat: bool = False) -> DataFrame:
    """Keep daily rows that pass their segment's ``uhf`` predicate and rights classes."""
    masks = [f"{p}_mask" for p in S.RIGHTS_PRODUCTS]
    sc = F.broadcast(scopes.select("scope_id", "uhf_id", *masks))
    return (daily.join(sc, "scope_id")
            .where(plan.predicate("uhf") & rights_mask_ok(F.col("rights"), masks, compat))
            .drop("uhf_id", *masks))


def enrol_first_day(daily: DataFrame) -> DataFrame:
    """Enrol each person on the first day they have a daily row, keeping every variation of that day.

    Later days add nothing, even in another variation. Per person the rows are at most
    days x variations, so the window partition stays small even for very active people.
    """
    w = Window.partitionBy("scope_id", "unified_id").orderBy("dt")
    return (daily.withColumn("_first", F.min("dt").over(w.rowsBetween(Window.unboundedPreceding,
                                                                         Window.unboundedFollowing)))
            .where(F.col("dt") == F.col("_first")).drop("_first"))


def exclude_enrolled(candidates: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Candidates whose person has no enrolment yet in the same experiment, client and segment."""
    keys = ["exp_id", "client", "segment", "unified_id"]
    return candidates.join(enrolled.select(*keys).distinct(), keys, "left_anti")


def as_enrolments(rows: DataFrame) -> DataFrame:
    return rows.select(*ENROLMENT_COLUMNS)


def enrolment_days_due(enrolled: DataFrame, first_day: _dt.date | None, last_day: _dt.date | None) -> DataFrame:
    """Days still to load: those without enrolment rows, plus the latest day that has rows.

    An experiment that is not in the catalog has no first and last day (None), so none of its days are missing.
    """
    spark = enrolled.sparkSession
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("dt"))
    loaded = enrolled.select(utc_date("exp_start_dt").alias("dt")).distinct()
    missing = days.join(loaded, "dt", "left_anti")
    latest = loaded.agg(F.max("dt").alias("dt")).where(F.col("dt").isNotNull())
    return missing.unionByName(latest).distinct()


def web_to_app_link(web_enrolled: DataFrame, app_events: DataFrame, window_start: int | None,
                    window_end: int | None) -> DataFrame:
    """App activity of web enrolees, found through their payment account, in their web variation."""
    if window_start is None:
        return app_events.sparkSession.createDataFrame(
            [], "unified_id long, variation int, exp_start_dt long, rights long, user_id long, "
                "payment_account_id long, country string, auth int")
    # Only the event time bounds the app log here (no partition-date rule applies); the
    # timestamp bounds still prune Parquet row groups by their statistics.
    web = (web_enrolled.where(F.col("payment_account_id") > 0)
           .select("payment_account_id", "variation").distinct())
    app = app_events.where((F.col("unified_id") > 0)
                           & (F.col("payment_account_id") > 0)
                           & F.col("datetime").between(F.timestamp_seconds(F.lit(window_start)),
                                                       F.timestamp_seconds(F.lit(window_end))))
    joined = app.join(web, "payment_account_id")
    attrs = F.struct("datetime", "rights", "user_id", "payment_account_id", "country", "auth")
    return (joined.groupBy("unified_id", "variation").agg(F.min(attrs).alias("f"))
            .select("unified_id", "variation", epoch(F.col("f.datetime")).alias("exp_start_dt"),
                    F.col("f.rights").alias("rights"), F.col("f.user_id").alias("user_id"),
                    F.col("f.payment_account_id").alias("payment_account_id"),
                    F.col("f.country").alias("country"), F.col("f.auth").alias("auth")))
