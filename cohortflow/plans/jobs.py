"""Runnable jobs of the experiment analytics: each takes a Spark session and the folder
holding the input logs, and returns a DataFrame.

Jobs about one experiment default to a flagship experiment and client, which callers
override with keyword arguments. Jobs that write tables write under the session's
checkpoint folder (``spark.checkpoint.dir``), in a fresh sub-folder per run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.functions.columns import rights_digit, utc_date, variation_at
from cohortflow.operators import enrolment as E
from cohortflow.operators import experiments as X
from cohortflow.operators import measures as M
from cohortflow.operators import significance as T
from cohortflow.operators import subscriptions as SUB
from cohortflow.operators.cumulative import (cumulative_table, cumulative_totals as running_totals,
                                             cumulative_variance as running_variance, densify_daily, to_long)
from cohortflow.plans.pipeline import Run, materialize, single_scope_run
from cohortflow.plans.predicates import lenient_casts
from cohortflow.plans.scopes import ScopePlan, scopes_for_experiment, scopes_from_catalog
from cohortflow.settings import Settings
from cohortflow.sources.tables import Tables

# The experiment and app client single-experiment jobs analyse unless told otherwise.
FLAGSHIP_EXPERIMENT = 3056
FLAGSHIP_CLIENT = "NXT_IOS"
SECOND_EXPERIMENT = 3001
DEFAULT_DOMAIN = "NX Monetization"
SEGMENT_REJECTS = "exp_id bigint, client string, segment string, option string, reason string"
CONVERSION_MEASURES = ["members", "subscriber_cnt", "buyer_cnt"]


def tables(spark: SparkSession, base_dir: str) -> Tables:
    """Input logs of ``base_dir``; the session works in UTC, as every date rule here does."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, base_dir)


# ---------------------------------------------------------------- catalog
def active_experiments(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    return X.active_experiments(tables(spark, base_dir).experiments, settings)


def experiment_info(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    return X.experiment_info(tables(spark, base_dir).experiments, settings)


def config_project_link(spark, base_dir) -> DataFrame:
    return X.config_project_link(tables(spark, base_dir).experiments)


def config_segments(spark, base_dir) -> DataFrame:
    return X.config_segments(tables(spark, base_dir).experiments)


def experiment_rejects(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    t = tables(spark, base_dir)
    return X.experiment_rejects(t.experiments, t.experiment_windows, settings)


def segment_rejects(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    """Scopes of the edited catalogue that cannot run: one row for each faulty segment option, with the reason."""
    t = tables(spark, base_dir)
    catalog = X.as_edited(t.experiments, t.configuration_edits, settings)
    plan = ScopePlan.compile(scopes_from_catalog(catalog, t.experiment_windows, settings), settings.billing_lookback_days)
    return spark.createDataFrame(plan.rejects, SEGMENT_REJECTS)


def experiment_scopes(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    t = tables(spark, base_dir)
    return X.experiment_scopes(t.experiments, t.experiment_windows, settings)


def rights_filter(spark, base_dir) -> DataFrame:
    """Every distinct entitlement value seen in the event logs, decoded per product into its classes."""
    t = tables(spark, base_dir)
    rights = t.app_events.select("rights").union(t.web_events.select("rights")).distinct()
    per_product = rights.select("rights", F.explode(F.array(*[
        F.struct(F.lit(p).alias("product"), rights_digit("rights", i).alias("digit"))
        for i, p in enumerate(S.RIGHTS_PRODUCTS)])).alias("p")).select("rights", "p.product", "p.digit")
    names = []
    for name, digits in S.RIGHTS_CLASSES.items():
        ok = F.lit(True) if digits is None else F.col("digit").isin(*digits)
        names.append(F.when(ok, F.lit(name)))
    classes = F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))
    return per_product.select("rights", "product", "digit", classes.alias("classes"))


# ---------------------------------------------------------------- enrolment
def _window_of(t: Tables, exp_id: int, settings: Settings):
    w = X.resolved_windows(t.experiment_windows.where(F.col("id") == exp_id), settings).collect()
    return (w[0]["window_start"], w[0]["window_end"]) if w else (None, None)


def scan_exposure_events(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                         settings: Settings = S.DEFAULTS) -> DataFrame:
    t = tables(spark, base_dir)
    events = t.web_events if client == S.WEB_CLIENT else t.app_events
    ws, we = _window_of(t, exp_id, settings)
    return E.scan_exposure_events(events, ws, we, client)


def variation_lookup(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT) -> DataFrame:
    ev = tables(spark, base_dir).app_events.where(F.array_contains("experiment_ids", F.lit(exp_id)))
    return (ev.select("unified_id", "datetime", variation_at(exp_id).alias("variation"))
            .where(F.col("variation") > 0))


def _daily(run: Run, kind: str = E.WEB) -> DataFrame:
    return run.daily_exposures(segments=False, web_kind=kind).select(*E.DAILY_COLUMNS)


def first_exposure_app(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                       settings: Settings = S.DEFAULTS) -> DataFrame:
    return _daily(single_scope_run(tables(spark, base_dir), exp_id, client, settings))


def first_exposure_web(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, settings: Settings = S.DEFAULTS) -> DataFrame:
    return _daily(single_scope_run(tables(spark, base_dir), exp_id, S.WEB_CLIENT, settings), E.WEB)


def first_exposure_mobile_web(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT,
                              settings: Settings = S.DEFAULTS) -> DataFrame:
    return _daily(single_scope_run(tables(spark, base_dir), exp_id, S.WEB_CLIENT, settings), E.MOBILE_WEB)


def enrolments_for(run: Run, web_kind: str = E.WEB) -> DataFrame:
    return run.enrolments(segments=True, web_kind=web_kind)


def enrol_first_day(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                    settings: Settings = S.DEFAULTS) -> DataFrame:
    run = single_scope_run(tables(spark, base_dir), exp_id, client, settings)
    return E.as_enrolments(enrolments_for(run))


def web_to_app_link(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, settings: Settings = S.DEFAULTS) -> DataFrame:
    t = tables(spark, base_dir)
    run = single_scope_run(t, exp_id, S.WEB_CLIENT, settings)
    web = enrolments_for(run, E.MOBILE_WEB)
    ws, we = _window_of(t, exp_id, settings)
    return E.web_to_app_link(web, t.app_events, ws, we)


def catalog_run(t: Tables, settings: Settings, exp_ids=None, clients=None) -> Run:
    scopes = scopes_from_catalog(t.experiments, t.experiment_windows, settings, exp_ids, clients)
    return Run(t, ScopePlan.compile(scopes, settings.billing_lookback_days), settings)


def all_scopes_enrolment(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    run = catalog_run(tables(spark, base_dir), settings)
    return E.as_enrolments(run.enrolments())


def segment_filter(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    """Per scope, exposure events passing the segment's event predicate and the start-event test."""
    t = tables(spark, base_dir)
    run = catalog_run(t, settings)
    scopes = run.scopes()
    app_clients = [c for c in run.plan.clients() if c != S.WEB_CLIENT]
    with lenient_casts(spark):
        rows = E.exposure_rows(t.app_events, run.plan, scopes, E.APP, True, app_clients, by_partition_date=False)
        if S.WEB_CLIENT in run.plan.clients():
            web = E.exposure_rows(t.web_events, run.plan, scopes, E.WEB, True, [S.WEB_CLIENT],
                                  by_partition_date=False)
            rows = rows.unionByName(web)
    counts = rows.where(~F.col("is_install")).groupBy("scope_id").agg(F.count(F.lit(1)).alias("events"))
    return (scopes.select("scope_id", "exp_id", "client", "segment").join(counts, "scope_id", "left")
            .select("exp_id", "client", "segment", F.coalesce("events", F.lit(0)).cast("long").alias("events")))


def daily_members_approx(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    t = tables(spark, base_dir)
    clients = [c for c in S.ALL_CLIENTS if c != S.WEB_CLIENT]
    scopes = scopes_from_catalog(t.experiments, t.experiment_windows, settings, clients=clients)
    run = Run(t, ScopePlan.compile(scopes, settings.billing_lookback_days), settings)
    return M.daily_members_approx(run.enrolments())


# ---------------------------------------------------------------- subscriptions
def _experiment_dates(t: Tables, exp_id: int, settings: Settings):
    rows = t.experiments.where((F.col("id") == exp_id) & (F.col("product") == settings.product)) \
        .select("date_start", "date_end").limit(1).collect()
    if not rows:
        return None, None
    ds, de = rows[0]
    start = _dt.datetime.fromtimestamp(ds, S.UTC).date()
    end = _dt.datetime.fromtimestamp(de, S.UTC).date() if de > ds else settings.as_of_date
    return start, end


def scan_subscription_events(spark, base_dir, start_date=_dt.date(2026, 4, 1), swf: str | None = None,
                             settings: Settings = S.DEFAULTS) -> DataFrame:
    t = tables(spark, base_dir)
    return SUB.scan_subscription_events(t.subscription_events, start_date, swf, settings.billing_lookback_days)


def _lifecycle_frames(t: Tables, exp_id: int, settings: Settings, shf: str | None = None):
    start, end = _experiment_dates(t, exp_id, settings)
    if start is None:
        events = SUB.lifecycle_events(t.subscription_events).limit(0)
        lower = end = _dt.date(1970, 1, 1)
    else:
        events = SUB.scan_subscription_events(t.subscription_events, start, None, settings.billing_lookback_days)
        lower = start - _dt.timedelta(days=settings.billing_lookback_days)
    folded = SUB.fold(events)
    shf_ok = F.coalesce(F.expr(shf).cast("boolean"), F.lit(False)) if shf else None
    kept = SUB.keep_lifecycles(folded, F.lit(lower), F.lit(end), shf_ok)
    return events, folded, kept, lower, end


def subscription_lifecycle(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, shf: str | None = None,
                           settings: Settings = S.DEFAULTS) -> DataFrame:
    _, _, kept, _, _ = _lifecycle_frames(tables(spark, base_dir), exp_id, settings, shf)
    return kept.select(*SUB.LIFECYCLE_COLUMNS)


def instant_offer_flags(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, settings: Settings = S.DEFAULTS) -> DataFrame:
    _, _, kept, _, _ = _lifecycle_frames(tables(spark, base_dir), exp_id, settings)
    offers = SUB.instant_offer_counts(kept)
    return (kept.join(offers, ["variant_id", "unified_id"])
            .select("subscription_id", "product_code", "unified_id", "has_pro_instant_offer",
                    "has_book_instant_offer"))


def subscription_facts(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, settings: Settings = S.DEFAULTS) -> DataFrame:
    t = tables(spark, base_dir)
    start, end = _experiment_dates(t, exp_id, settings)
    if start is None:
        start = end = _dt.date(9999, 1, 1)  # no such experiment: no rows, with the usual columns
    events = SUB.scan_subscription_events(t.subscription_events, start, None, settings.billing_lookback_days)
    lower = start - _dt.timedelta(days=settings.billing_lookback_days)
    return SUB.subscription_facts(events, F.lit(lower), F.lit(end)).drop("variant_id")


def net_revenue(spark, base_dir) -> DataFrame:
    folded = SUB.fold(SUB.lifecycle_events(tables(spark, base_dir).subscription_events))
    return folded.select(*SUB.KEY, "platform", "revenue", "refund_revenue")


def intro_price_adjust(spark, base_dir) -> DataFrame:
    ev = tables(spark, base_dir).subscription_events.where(F.col("event").isin("Charged", "Refunded"))
    return ev.select("subscription_id", "product_code", "product_id", "event", "datetime",
                     SUB.intro_adjusted("product_id", "usd_price").alias("adjusted_price"))


def one_time_purchase_flag(spark, base_dir) -> DataFrame:
    folded = SUB.fold(SUB.lifecycle_events(tables(spark, base_dir).subscription_events))
    return folded.select(*SUB.KEY, "is_otp")


def upgrade_credit(spark, base_dir) -> DataFrame:
    folded = SUB.fold(SUB.lifecycle_events(tables(spark, base_dir).subscription_events))
    return folded.where("has_upgrade").select(*SUB.KEY, "upgrade_dt", "upgrade_revenue")


def charge_history_dedup(spark, base_dir) -> DataFrame:
    """Per subscription the charge history as an ordered array of (date, price)."""
    charges = SUB.charge_history(SUB.lifecycle_events(tables(spark, base_dir).subscription_events))
    ordered = F.array_sort(F.collect_list(F.struct("datetime", "price", "date")))
    return (charges.groupBy(*SUB.KEY).agg(ordered.alias("c"))
            .select(*SUB.KEY, F.transform("c", lambda x: F.struct(x["date"].alias("date"),
                                                                    x["price"].alias("price"))).alias("charges")))


def lifetime_revenue(spark, base_dir) -> DataFrame:
    events = SUB.lifecycle_events(tables(spark, base_dir).subscription_events)
    folded = SUB.fold(events)
    return SUB.lifetime_revenue(SUB.charge_history(events), folded).select(*SUB.KEY, "lifetime_revenue")


def subscription_retention(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    """What share of each month's new paying subscriptions renews a first, second and further time."""
    events = SUB.lifecycle_events(tables(spark, base_dir).subscription_events)
    known = events.where(F.col("datetime") < F.timestamp_seconds(F.lit(settings.as_of_epoch)))
    return SUB.renewals(SUB.paid_subscriptions(known), settings.as_of_date)


# ---------------------------------------------------------------- measures
def _run(spark, base_dir, exp_id, client, settings) -> Run:
    return single_scope_run(tables(spark, base_dir), exp_id, client, settings)


def attribute_subscriptions(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                            settings: Settings = S.DEFAULTS) -> DataFrame:
    rows = _run(spark, base_dir, exp_id, client, settings).attributed()
    return rows.select("dt", "unified_id", "variation", "exp_start_dt", "subscription_id", "product_code",
                       "product_id", "subscribed_dt", "charge_dt", "is_otp", "revenue")


def daily_flags(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                settings: Settings = S.DEFAULTS) -> DataFrame:
    return _run(spark, base_dir, exp_id, client, settings).flags().select(*M.FLAG_COLUMNS)


def daily_metrics(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                  settings: Settings = S.DEFAULTS) -> DataFrame:
    return _run(spark, base_dir, exp_id, client, settings).daily_metrics().select("dt", "variation", *M.MEASURES)


ACCESS = ["members", "install_cnt", "subscriber_cnt", "otp_owner_cnt", "access_owner_cnt", "access_instant_cnt",
          "access_ex_trial_cnt", "access_trial_cnt", "access_otp_cnt", "subscriptions_cnt", "access_cnt"]
TRIAL = ["trial_subscriber_cnt", "active_trial_cnt", "pending_trial_cnt", "charged_trial_cnt",
         "any_charged_trial_cnt", "active_charged_trial_cnt", "cancel_trial_cnt", "trial_buyer_cnt"]
CHARGE = ["late_charged_cnt", "subscribe_buyer_cnt", "buyer_cnt", "subscription_charge_cnt", "charge_cnt",
          "refund_14d_cnt", "pending_14d_charge_cnt", "cancel_14d_cnt", "cancel_1m_cnt", "recurrent_charge_cnt",
          "upgrade_cnt"]
REVENUE = ["revenue", "refund_revenue", "recurrent_revenue", "trial_revenue", "active_trial_revenue",
           "lifetime_revenue", "upgrade_revenue", "arpu_var", "lifetime_arpu_var", "arppu_var"]


def daily_access_measures(spark, base_dir, **kw) -> DataFrame:
    return daily_metrics(spark, base_dir, **kw).select("dt", "variation", *ACCESS)


def daily_trial_measures(spark, base_dir, **kw) -> DataFrame:
    return daily_metrics(spark, base_dir, **kw).select("dt", "variation", *TRIAL)


def daily_charge_measures(spark, base_dir, **kw) -> DataFrame:
    return daily_metrics(spark, base_dir, **kw).select("dt", "variation", *CHARGE)


def daily_revenue_measures(spark, base_dir, **kw) -> DataFrame:
    return daily_metrics(spark, base_dir, **kw).select("dt", "variation", *REVENUE)


def subscriptions_per_user_variance(spark, base_dir, **kw) -> DataFrame:
    return daily_metrics(spark, base_dir, **kw).select("dt", "variation", "subscriptions_per_user_var")


def conversion_daily(flags: DataFrame) -> DataFrame:
    """Members, subscribers and buyers per scope, cohort date and variation (people counted once)."""
    per_person = flags.groupBy(*M.DAY, "unified_id").agg(
        F.max((F.col("in7") & F.col("sub")).cast("int")).alias("s"),
        F.max((F.col("in7") & F.col("paid")).cast("int")).alias("b"))
    return per_person.groupBy(*M.DAY).agg(F.count(F.lit(1)).alias("members"),
                                          F.sum("s").cast("long").alias("subscriber_cnt"),
                                          F.sum("b").cast("long").alias("buyer_cnt"))


def _conversion(run: Run) -> DataFrame:
    return conversion_daily(run.flags())


def subscriber_conversion_daily(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                                settings: Settings = S.DEFAULTS) -> DataFrame:
    return (_conversion(_run(spark, base_dir, exp_id, client, settings))
            .select("dt", "variation", *CONVERSION_MEASURES).orderBy("dt", "variation"))


def _dense_conversion(run: Run) -> DataFrame:
    return densify_daily(_conversion(run), CONVERSION_MEASURES, M.SCOPE)


def densify_daily_job(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                      settings: Settings = S.DEFAULTS) -> DataFrame:
    return _dense_conversion(_run(spark, base_dir, exp_id, client, settings)) \
        .select("dt", "variation", *CONVERSION_MEASURES)


def _totals(run: Run) -> DataFrame:
    return running_totals(_dense_conversion(run), CONVERSION_MEASURES, M.SCOPE)


def cumulative_totals(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                      settings: Settings = S.DEFAULTS) -> DataFrame:
    return _totals(_run(spark, base_dir, exp_id, client, settings)).select("dt", "variation", *CONVERSION_MEASURES)


def cumulative_long(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                    settings: Settings = S.DEFAULTS) -> DataFrame:
    totals = _totals(_run(spark, base_dir, exp_id, client, settings))
    return to_long(totals, CONVERSION_MEASURES, [*M.SCOPE, "dt", "variation"])


def cumulative_variance(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                        settings: Settings = S.DEFAULTS) -> DataFrame:
    """Pooled running variance of per-person revenue from subscriptions started within the week."""
    rows = _run(spark, base_dir, exp_id, client, settings).attributed()
    in7 = F.col("matched") & F.col("subscribed_dt").between(
        F.col("exp_start_dt"), F.col("exp_start_dt") + settings.in_window_seconds)
    per_person = rows.groupBy(*M.DAY, "unified_id").agg(
        F.sum(F.when(in7, F.col("revenue")).otherwise(F.lit(0.0))).alias("x"))
    daily = per_person.groupBy(*M.DAY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"),
        F.coalesce(F.var_samp("x"), F.lit(0.0)).alias("v"))
    dense = densify_daily(daily, ["n", "s", "v"], M.SCOPE)
    return running_variance(dense, M.SCOPE).select("dt", "variation", "n_cum", "sum_cum", "var_cum")


def _ratios(run: Run, client: str) -> DataFrame:
    return T.ratio_metrics(_totals(run), client, keys=M.SCOPE)


def ratio_metrics(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                  settings: Settings = S.DEFAULTS) -> DataFrame:
    return _ratios(_run(spark, base_dir, exp_id, client, settings), client) \
        .select("dt", "variation", "metric", "mean", "variance", "n")


def _pairs(spark, base_dir, exp_id, client, settings) -> DataFrame:
    run = _run(spark, base_dir, exp_id, client, settings)
    return T.pair_with_control(_ratios(run, client), settings.control_variation, M.SCOPE)


def pair_with_control(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                      settings: Settings = S.DEFAULTS) -> DataFrame:
    return _pairs(spark, base_dir, exp_id, client, settings).drop(*M.SCOPE)


def z_test(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
           settings: Settings = S.DEFAULTS) -> DataFrame:
    return T.z_test(_pairs(spark, base_dir, exp_id, client, settings).drop(*M.SCOPE), settings.alpha)


def effect_size(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                settings: Settings = S.DEFAULTS) -> DataFrame:
    return T.effect_size(_pairs(spark, base_dir, exp_id, client, settings).drop(*M.SCOPE))


def z_test_from_pvalue(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT, p: float = 0.05,
                       settings: Settings = S.DEFAULTS) -> DataFrame:
    return T.z_test_from_pvalue(_pairs(spark, base_dir, exp_id, client, settings).drop(*M.SCOPE), p,
                                settings.alpha)


def _significance(run: Run, client: str) -> DataFrame:
    return T.significance_table(_totals(run), client, run.settings.control_variation, run.settings.alpha,
                                keys=M.SCOPE)


def significance_table(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                       settings: Settings = S.DEFAULTS) -> DataFrame:
    return _significance(_run(spark, base_dir, exp_id, client, settings), client).select(*T.RESULT_COLUMNS)


def subscriber_conversion_test(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                               settings: Settings = S.DEFAULTS) -> DataFrame:
    """Significance of the subscriber conversion; an experiment without a valid start event has no rows."""
    run = _run(spark, base_dir, exp_id, client, settings)
    info = X.experiment_info(run.tables.experiments.where(F.col("id") == exp_id), settings)
    valid = info.where("is_valid").select(F.col("id").alias("exp_id"))
    return (_significance(run, client).where(F.col("metric") == "subscriber conversion")
            .join(F.broadcast(valid), "exp_id", "left_semi").select(*M.SCOPE, *T.RESULT_COLUMNS))


def cross_device_metrics(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                         settings: Settings = S.DEFAULTS) -> DataFrame:
    run = _run(spark, base_dir, exp_id, client, settings)
    return run.cross_device_metrics().select("dt", "variation", *M.MEASURES)


def merge_populations(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                      settings: Settings = S.DEFAULTS) -> DataFrame:
    run = _run(spark, base_dir, exp_id, client, settings)
    enrolled = materialize(run.enrolments(), "enrolled")
    direct = run.daily_metrics(enrolled)
    cross = run.cross_device_metrics(enrolled)
    return M.merge_populations(direct, cross).select("dt", "variation", *M.MEASURES)


def all_scopes_daily_metrics(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    run = catalog_run(tables(spark, base_dir), settings)
    return run.daily_metrics().select(*M.DAY, *M.MEASURES)


def all_scopes_conversion_test(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    t = tables(spark, base_dir)
    clients = [c for c in S.ALL_CLIENTS if c != S.WEB_CLIENT]
    scopes = scopes_from_catalog(t.experiments, t.experiment_windows, settings, clients=clients)
    run = Run(t, ScopePlan.compile(scopes, settings.billing_lookback_days), settings)
    dense = densify_daily(conversion_daily(run.flags()), CONVERSION_MEASURES, M.SCOPE)
    totals = running_totals(dense, CONVERSION_MEASURES, M.SCOPE)
    sig = T.significance_table(totals, None, settings.control_variation, settings.alpha, keys=M.SCOPE)
    return sig.where(F.col("metric") == "subscriber conversion").select(*M.SCOPE, *T.RESULT_COLUMNS)


def cumulative_wide(run: Run) -> DataFrame:
    daily = run.daily_metrics()
    return cumulative_table(densify_daily(daily, M.MEASURES, M.SCOPE), M.MEASURES, M.SCOPE)


# ---------------------------------------------------------------- stored tables
ENROLMENT_STORED = M.SCOPE + ["unified_id", "variation", "exp_start_dt", "rights", "user_id", "payment_account_id",
                              "country", "auth", "month"]


def _enrolment_schema():
    from pyspark.sql import types as Ty
    from cohortflow.schemas import ENROLMENT
    return Ty.StructType(ENROLMENT.fields + [Ty.StructField("month", Ty.StringType())])


def days_due(stored: DataFrame, scopes: DataFrame) -> DataFrame:
    """Per scope, the days still to load: days without rows, plus the latest day with rows.

    Days run over the scope's experiment dates (to the run's date when open) and its exposure window.
    """
    keys = ["exp_id", "client", "segment"]
    first, last = F.least("sub_start", utc_date("window_start")), F.greatest("sub_end", utc_date("window_end"))
    days = scopes.select("scope_id", *keys, F.explode(F.sequence(first, last)).alias("dt"))
    loaded = stored.select(*keys, utc_date("exp_start_dt").alias("dt")).distinct()
    missing = days.join(loaded, [*keys, "dt"], "left_anti")
    latest = loaded.groupBy(*keys).agg(F.max("dt").alias("dt")).join(scopes.select("scope_id", *keys), keys)
    return missing.select("scope_id", *keys, "dt").unionByName(latest.select("scope_id", *keys, "dt")).distinct()


def load_enrolments(run: Run, target: str) -> None:
    """Append the first exposures of every scope's due days for people not enrolled yet.

    One job for all scopes and days: due days come from the stored table, people already
    enrolled in the scope are excluded, and each new person enrols on their first due day
    with a daily row (all variations of that day). Re-running appends nothing, and a load
    that stopped while it appended is completed first.
    """
    from cohortflow.sinks import storage as ST
    spark = run.spark
    schema = _enrolment_schema()
    ST.create_if_absent(spark, target, schema, ST.SCOPE_PARTITIONS)
    ST.finish_appends(spark, target, schema, [*M.SCOPE, "unified_id", "variation"], ST.SCOPE_PARTITIONS)
    stored = spark.read.schema(schema).parquet(target)
    scopes = run.scopes()
    due = days_due(stored, scopes)
    candidates = run.daily_exposures(segments=True).join(due.select("scope_id", "dt"), ["scope_id", "dt"])
    fresh = E.enrol_first_day(E.exclude_enrolled(candidates, stored))
    out = E.as_enrolments(fresh).withColumn("month", ST.month_of_epoch("exp_start_dt"))
    ST.append_staged(out, target, ST.SCOPE_PARTITIONS)


def read_enrolments(spark: SparkSession, target: str, exp_id: int | None = None, client: str | None = None,
                    segment: str | None = None) -> DataFrame:
    df = spark.read.schema(_enrolment_schema()).parquet(target)
    for c, v in (("exp_id", exp_id), ("client", client), ("segment", segment)):
        if v is not None:
            df = df.where(F.col(c) == v)
    return df.select(*E.ENROLMENT_COLUMNS)


def enrolment_incremental_load(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                               settings: Settings = S.DEFAULTS, target: str | None = None) -> DataFrame:
    """Bring an enrolment table up to date for one experiment and client; returns the scope's rows."""
    import os
    from cohortflow.sinks import storage as ST
    target = target or os.path.join(ST.new_run_dir(spark, "enrolment_incremental_load"), "enrolments")
    run = single_scope_run(tables(spark, base_dir), exp_id, client, settings)
    load_enrolments(run, target)
    return read_enrolments(spark, target, exp_id, client, S.DEFAULT_SEGMENT)


def append_new_people(enrolled: DataFrame, target: str) -> None:
    """Append the enrolments of people who have none yet in their scope; nobody enrolled is revised."""
    from cohortflow.sinks import storage as ST
    spark, schema = enrolled.sparkSession, _enrolment_schema()
    ST.create_if_absent(spark, target, schema, ST.SCOPE_PARTITIONS)
    ST.finish_appends(spark, target, schema, [*M.SCOPE, "unified_id", "variation"], ST.SCOPE_PARTITIONS)
    fresh = E.exclude_enrolled(enrolled, spark.read.schema(schema).parquet(target))
    ST.append_staged(E.as_enrolments(fresh).withColumn("month", ST.month_of_epoch("exp_start_dt")), target, ST.SCOPE_PARTITIONS)


def cumulative_daily(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, client=FLAGSHIP_CLIENT,
                     settings: Settings = S.DEFAULTS) -> DataFrame:
    """All 41 measures, cumulated, in long form; stored partitioned by scope and month (scope replaced)."""
    import os
    from cohortflow.sinks import storage as ST
    run = _run(spark, base_dir, exp_id, client, settings)
    root = ST.new_run_dir(spark, "cumulative_daily")
    wide = cumulative_wide(run)
    long = to_long(wide, M.MEASURES, [*M.SCOPE, "dt", "variation"]).withColumn("month", F.date_format("dt", "yyyyMM"))
    stage = os.path.join(root, "stage")
    long.write.mode("errorifexists").parquet(stage)
    table = os.path.join(root, "exp_stats")
    ST.replace_scope(spark.read.schema(long.schema).parquet(stage), table, exp_id, client, S.DEFAULT_SEGMENT)
    return (ST.read_scope_table(spark, table, long.schema)
            .where((F.col("exp_id") == exp_id) & (F.col("client") == client) & (F.col("segment") == S.DEFAULT_SEGMENT))
            .select(*M.SCOPE, "dt", "variation", "metric", "value"))


def export_csv(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, settings: Settings = S.DEFAULTS) -> DataFrame:
    """Daily, cumulative and significance tables of every app client, written as CSV and counted back."""
    from cohortflow.sinks import storage as ST
    t = tables(spark, base_dir)
    info = X.experiment_info(t.experiments.where(F.col("id") == exp_id), settings).collect()
    clients = [c for c in dict.fromkeys(info[0]["clients_list"]) if c != S.WEB_CLIENT] if info else []
    scopes = scopes_for_experiment(t.experiments, t.experiment_windows, exp_id, clients, settings)
    run = Run(t, ScopePlan.compile(scopes, settings.billing_lookback_days), settings)
    dense = densify_daily(conversion_daily(run.flags()), CONVERSION_MEASURES, M.SCOPE)
    totals = running_totals(dense, CONVERSION_MEASURES, M.SCOPE)
    sig = (T.significance_table(totals, None, settings.control_variation, settings.alpha, keys=M.SCOPE)
           .where(F.col("metric") == "subscriber conversion"))
    frames = {"daily": dense.select("dt", "variation", *CONVERSION_MEASURES, "client", "segment"),
              "cumulative": totals.select("dt", "variation", *CONVERSION_MEASURES, "client", "segment"),
              "significance": sig.select("exp_id", *T.RESULT_COLUMNS, "client", "segment")}
    return ST.export_csv(frames, ST.new_run_dir(spark, "export_csv"))


def conform_output(spark, base_dir) -> DataFrame:
    from cohortflow.sinks import storage as ST
    return ST.conform_output(tables(spark, base_dir).subscription_events)


def sample_ratio_check(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    """Per experiment scope, whether enrolments split evenly over the configured variations."""
    t = tables(spark, base_dir)
    run = catalog_run(t, settings)
    variations = t.experiments.where(F.col("product") == settings.product).select(
        F.col("id").alias("exp_id"), "variations").distinct()
    return T.sample_ratio_check(E.as_enrolments(run.enrolments()), variations)
