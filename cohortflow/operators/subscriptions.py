"""Subscription lifecycles folded from the billing event log.

One lifecycle row per (subscription_id, product_code): first times of each event kind,
attributes of the first 'Subscribed' event, first charge and refund revenue net of the
store's share, lifetime revenue over the de-duplicated charge history, the credit of
the first plan change, and per-person instant-offer counts.

Every fold is a grouped aggregate of conditional ``min(struct(...))`` values, so Spark
combines partial results map-side and a very active subscription key costs no more
than any other. Only the charge history needs order (a same-day re-charge is dropped),
which is a ``lag`` over the charged rows of one subscription.

A ``variant_id`` column keys the fold, so subscriptions of several experiments (each
with its own look-back start, end date and segment predicates) fold in one pass.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.functions.columns import (epoch_or_zero, intro_adjusted, join_null_safe, null_to, one_time_purchase,
                                          store_share, upgrade_credit)

KEY = ["subscription_id", "product_code"]
VKEY = ["variant_id", *KEY]

LIFECYCLE_COLUMNS = ["subscription_id", "product_code", "subscribed_dt", "charge_dt", "cancel_dt", "refund_dt",
                     "upgrade_dt", "first_charge_expected_dt", "platform", "trial", "funnel_source", "product_id",
                     "user_id", "unified_id", "payment_account_id", "service_name", "duration_count", "is_otp"]
FACT_EXTRA = ["revenue", "refund_revenue", "lifetime_revenue", "upgrade_revenue",
              "has_pro_instant_offer", "has_book_instant_offer"]
FACT_COLUMNS = LIFECYCLE_COLUMNS + FACT_EXTRA


def lifecycle_events(subscription_events: DataFrame) -> DataFrame:
    """Billing events of the seven lifecycle kinds (exact spelling); other kinds are ignored."""
    return subscription_events.where(F.col("event").isin(*S.LIFECYCLE_EVENTS))


def scan_subscription_events(subscription_events: DataFrame, start_date: _dt.date,
                             swf: str | None = None, lookback_days: int = 15) -> DataFrame:
    """Billing events from ``lookback_days`` before the start date on, under a row predicate."""
    lower = start_date - _dt.timedelta(days=lookback_days)
    out = lifecycle_events(subscription_events).where(F.col("date") >= F.lit(lower))
    if swf is not None:
        out = out.where(F.coalesce(F.expr(swf).cast("boolean"), F.lit(False)))
    return out


def _with_variant(events: DataFrame) -> DataFrame:
    return events if "variant_id" in events.columns else events.withColumn("variant_id", F.lit(0))


def _first_of_each_kind(e):
    """Aggregates of one group: the earliest event of each lifecycle kind, with its attributes."""
    sub_attrs = F.struct(
        "datetime", "platform", "trial", "funnel_source", "product_id", "user_id", "unified_id",
        "payment_account_id", "service_name", "duration_count", "datetime_next_billing")
    return [
        F.min(F.when(e == "Subscribed", sub_attrs)).alias("s"),
        F.min(F.when(e == "Charged", F.struct("datetime", "usd_price"))).alias("c"),
        F.min(F.when(e == "Canceled", F.col("datetime"))).alias("cancel_ts"),
        F.min(F.when(e == "Refunded",
                     F.struct("datetime", intro_adjusted("product_id", "usd_price").alias("price")))).alias("r"),
        F.min(F.when(e.isin("Upgrade", "Crossgrade"),
                     F.struct("datetime", upgrade_credit().alias("credit")))).alias("u"),
    ]


FIRSTS = ["s", "c", "cancel_ts", "r", "u"]


def lifecycle_columns(keys: list[str]) -> list:
    """Lifecycle columns from the earliest-of-each-kind structs (s, c, cancel_ts, r, u).

    Empty conditional aggregates give 0 or '' as the lifecycle's consumers expect;
    ``subscribed_date`` (the date of the first 'Subscribed' event, 1970-01-01 when none)
    is kept for the keep rule and lifetime revenue.
    """
    def s(f: str):
        return F.col(f"s.{f}")

    platform = F.coalesce(s("platform"), F.lit(""))
    fce = F.when(s("datetime").isNull(), F.lit(0).cast("long")).otherwise(
        F.unix_seconds(F.greatest(s("datetime"), F.coalesce(s("datetime_next_billing"), s("datetime")))))
    trial = F.coalesce(s("trial"), F.lit(0))
    service = F.coalesce(s("service_name"), F.lit(""))
    duration = F.coalesce(s("duration_count"), F.lit(0))
    product_id = F.coalesce(s("product_id"), F.lit(""))
    share = store_share(platform)
    return [
        *keys,
        epoch_or_zero(s("datetime")).alias("subscribed_dt"),
        epoch_or_zero(F.col("c.datetime")).alias("charge_dt"),
        epoch_or_zero(F.col("cancel_ts")).alias("cancel_dt"),
        epoch_or_zero(F.col("r.datetime")).alias("refund_dt"),
        epoch_or_zero(F.col("u.datetime")).alias("upgrade_dt"),
        fce.alias("first_charge_expected_dt"),
        platform.alias("platform"),
        trial.alias("trial"),
        F.coalesce(s("funnel_source"), F.lit("")).alias("funnel_source"),
        product_id.alias("product_id"),
        F.coalesce(s("user_id"), F.lit(0).cast("long")).alias("user_id"),
        F.coalesce(s("unified_id"), F.lit(0).cast("long")).alias("unified_id"),
        F.coalesce(s("payment_account_id"), F.lit(0).cast("long")).alias("payment_account_id"),
        service.alias("service_name"),
        duration.alias("duration_count"),
        one_time_purchase(duration, service, trial, product_id).alias("is_otp"),
        (F.coalesce(F.col("c.usd_price"), F.lit(0.0)) * share).alias("revenue"),
        (F.coalesce(F.col("r.price"), F.lit(0.0)) * share).alias("refund_revenue"),
        F.coalesce(F.col("u.credit"), F.lit(0.0)).alias("upgrade_revenue"),
        F.coalesce(F.to_date(s("datetime")), F.lit(_dt.date(1970, 1, 1))).alias("subscribed_date"),
        F.col("c").isNotNull().alias("has_charge"),
        F.col("u").isNotNull().alias("has_upgrade"),
    ]


def fold(events: DataFrame) -> DataFrame:
    """Fold lifecycle events into one row per (variant_id, subscription_id, product_code)."""
    ev = _with_variant(events)
    agg = ev.groupBy(*VKEY).agg(*_first_of_each_kind(F.col("event")))
    return agg.select(*lifecycle_columns(VKEY))


def suffix_folds(events: DataFrame, group: str = "swf_class") -> DataFrame:
    """Per (group, subscription key, event date): the fold of every event on or after that date.

    Events are first reduced to one row per key and date; a running minimum from the
    latest date backwards then gives, on each date's row, the fold a scan starting on
    that date would produce. ``prev_date`` is the key's previous event date, so the
    row serves every scan start in (prev_date, date].
    """
    daily = events.groupBy(group, *KEY, "date").agg(*_first_of_each_kind(F.col("event")))
    back = (Window.partitionBy(group, *KEY).orderBy(F.desc("date"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    fwd = Window.partitionBy(group, *KEY).orderBy("date")
    return daily.select(group, *KEY, "date", F.lag("date").over(fwd).alias("prev_date"),
                        *[F.min(c).over(back).alias(c) for c in FIRSTS])


def variant_lifecycles(suffix: DataFrame, variants: DataFrame, group: str = "swf_class") -> DataFrame:
    """Lifecycle rows of each variant whose scan starts at ``lower_date``, subscribed from then to ``upper_date``.

    Each suffix row pairs with the variants whose scan start falls in (prev_date, date] and
    whose dates hold its first subscription, so the broadcast range join yields just
    the kept (variant, subscription) pairs instead of one copy of the log per variant.
    """
    v = F.broadcast(variants)
    cond = ((suffix[group] == v[group]) & (v["lower_date"] <= suffix["date"])
            & (suffix["prev_date"].isNull() | (suffix["prev_date"] < v["lower_date"]))
            & F.to_date(suffix["s.datetime"]).between(v["lower_date"], v["upper_date"]))
    pairs = suffix.where(F.col("s").isNotNull()).join(v, cond)
    return pairs.select(*lifecycle_columns(["variant_id", *KEY]), "lower_date", "upper_date", "shf_id",
                        suffix[group].alias(group))


def dedup_charges(charges: DataFrame, keys: list[str]) -> DataFrame:
    """Drop a charge whose date equals the date of the charge before it, per key.

    Order is (datetime, price, date). The order-dependent step runs per key and hour,
    so a key holding a large share of all charges is spread over many tasks: inside an
    hour a ``lag`` finds the predecessor, and the first charge of an hour takes the
    previous hour's last charge, found from one small row per key and hour.
    """
    b = charges.withColumn("_h", F.date_trunc("hour", "datetime"))
    w = Window.partitionBy(*keys, "_h").orderBy("datetime", "price", "date")
    b = b.withColumn("_prev", F.lag("date").over(w)).withColumn("_rn", F.row_number().over(w))
    last = b.groupBy(*keys, "_h").agg(F.max(F.struct("datetime", "price", "date")).alias("_last"))
    per_key = Window.partitionBy(*keys).orderBy("_h")
    before = last.select(*keys, "_h", F.lag(F.col("_last.date")).over(per_key).alias("_prev_hour"))
    b = join_null_safe(b, before, [*keys, "_h"], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_prev_hour")).otherwise(F.col("_prev"))
    return b.where(prev.isNull() | (prev != F.col("date"))).drop("_h", "_prev", "_rn", "_prev_hour")


def charge_history(events: DataFrame) -> DataFrame:
    """Charged rows per subscription with at most one charge per calendar date.

    Charges are ordered by time, then adjusted price; an entry whose partition date equals
    the previous entry's date is dropped. Exact repeats therefore count once.
    """
    ev = _with_variant(events).where(F.col("event") == "Charged")
    ev = ev.select(*VKEY, "date", "datetime", intro_adjusted("product_id", "usd_price").alias("price"))
    return dedup_charges(ev, VKEY)


def lifetime_revenue(charges: DataFrame, folded: DataFrame) -> DataFrame:
    """Sum of de-duplicated charges net of store share; iOS keeps 0.70 in the first year, then 0.85."""
    base = folded.select(*VKEY, "platform", "subscribed_date")
    p = F.lower(F.col("platform"))
    first_year = (F.col("date") >= F.col("subscribed_date")) & (F.col("date") < F.add_months("subscribed_date", 12))
    share = (F.when(p.contains("ios") & first_year, F.lit(S.IOS_FIRST_YEAR_SHARE))
             .when(p.contains("ios") | p.contains("and"), F.lit(S.STORE_SHARE))
             .otherwise(F.lit(1.0)))
    return (join_null_safe(charges, base, VKEY, "left")
            .withColumn("platform", F.coalesce("platform", F.lit("")))
            .withColumn("subscribed_date", F.coalesce("subscribed_date", F.lit(_dt.date(1970, 1, 1))))
            .groupBy(*VKEY).agg(F.sum(F.col("price") * share).alias("lifetime_revenue")))


def variant_lifetime_revenue(kept: DataFrame, charges: DataFrame, group: str = "swf_class") -> DataFrame:
    """Lifetime revenue of each kept (variant, subscription) over its own scan's charges.

    ``charges`` are Charged rows (group, key, date, datetime, price). Each pair sees the
    charges on or after its scan start and drops a charge dated like the one before it.
    """
    base = kept.select("variant_id", group, *KEY, "platform", "subscribed_date", "lower_date")
    ch = charges.select(group, *[F.col(k).alias(f"_c_{k}") for k in KEY], "date", "datetime", "price")
    cond = (base[group] == ch[group])
    for k in KEY:
        cond = cond & base[k].eqNullSafe(ch[f"_c_{k}"])
    joined = (base.join(ch, cond).drop(ch[group]).drop(*[f"_c_{k}" for k in KEY])
              .where(F.col("date") >= F.col("lower_date")))
    kept_charges = dedup_charges(joined, ["variant_id", *KEY])
    p = F.lower(F.col("platform"))
    first_year = (F.col("date") >= F.col("subscribed_date")) & (F.col("date") < F.add_months("subscribed_date", 12))
    share = (F.when(p.contains("ios") & first_year, F.lit(S.IOS_FIRST_YEAR_SHARE))
             .when(p.contains("ios") | p.contains("and"), F.lit(S.STORE_SHARE))
             .otherwise(F.lit(1.0)))
    return kept_charges.groupBy("variant_id", *KEY).agg(F.sum(F.col("price") * share).alias("lifetime_revenue"))


def paid_subscriptions(events: DataFrame) -> DataFrame:
    """Recurring subscriptions with a charge: ``platform`` and ``duration_count`` of the earliest 'Subscribed' event,
    the date of the ``first`` charge and the number of ``charges``, of which one a date counts."""
    events = events.where(F.col("subscription_id") != "")
    start = F.min(F.when(F.col("event") == "Subscribed", F.struct("datetime", "platform", "duration_count"))).alias("start")
    recurring = fold(events).where("is_otp = 0").select(*KEY)
    charges = charge_history(events).groupBy(*KEY).agg(
        F.min(F.struct("datetime", "price", "date")).alias("c"), F.count(F.lit(1)).alias("charges"))
    known = join_null_safe(charges, events.groupBy(*KEY).agg(start).where("start.duration_count > 0"), KEY)
    return join_null_safe(known, recurring, KEY).select(*KEY, "start.platform", "start.duration_count", F.col("c.date").alias("first"), "charges")


def renewals(subscriptions: DataFrame, today: _dt.date) -> DataFrame:
    """Per month of the first charge, platform, plan length and renewal: how many were due before ``today``, and how many were made.

    A renewal is due on the day of the first charge some months later, or on that month's last day.
    """
    alike = subscriptions.groupBy("first", "platform", "duration_count", "charges").agg(F.count(F.lit(1)).alias("n"))
    most = F.floor(F.months_between(F.lit(today), F.col("first")) / F.col("duration_count")).cast("int") + 1
    each = alike.withColumn("renewal", F.explode(F.sequence(F.lit(1), F.greatest(most, F.lit(1)))))
    due = each.where(F.add_months("first", F.col("renewal") * F.col("duration_count")) < F.lit(today))
    counts = due.groupBy(F.trunc("first", "month").alias("cohort"), "platform", "duration_count", "renewal").agg(
        F.sum("n").alias("due"), F.sum(F.when(F.col("charges") > F.col("renewal"), F.col("n")).otherwise(0)).alias("renewed"))
    return counts.withColumn("share", F.col("renewed") / F.col("due"))


def keep_lifecycles(folded: DataFrame, lower_date, upper_date, shf_ok=None) -> DataFrame:
    """Lifecycles subscribed within [lower, upper], outside e-mail funnels, passing ``shf``."""
    cond = (F.col("subscribed_date").between(lower_date, upper_date)
            & ~F.lower(F.col("funnel_source")).contains("email")
            & (F.col("subscribed_dt") > 0))
    if shf_ok is not None:
        cond = cond & shf_ok
    return folded.where(cond)


def instant_offer_counts(kept: DataFrame) -> DataFrame:
    """Per variant and person: kept subscriptions from an instant offer, for pro and book services.

    A grouped count joined back (rather than a window over the person) so that a person
    holding a large share of all rows, such as id 0, is counted map-side.
    """
    offer = F.col("funnel_source").contains("Instant Offer")
    service = F.lower(F.col("service_name"))
    return kept.groupBy("variant_id", "unified_id").agg(
        F.count_if(offer & service.contains("pro")).alias("has_pro_instant_offer"),
        F.count_if(offer & service.contains("book")).alias("has_book_instant_offer"))


def subscription_facts(events: DataFrame, lower_date, upper_date, shf_ok=None,
                       people: DataFrame | None = None) -> DataFrame:
    """Kept lifecycles with revenues, lifetime revenue, upgrade credit and instant-offer counts.

    ``events`` are the scanned billing events (optionally with ``variant_id``);
    ``lower_date``/``upper_date``/``shf_ok`` may be literals or columns of the variant.
    ``people`` (variant_id, unified_id), when given, restricts the output to persons
    someone will join on, after the per-person counts are taken.
    """
    folded = fold(events)
    kept = keep_lifecycles(folded, lower_date, upper_date, shf_ok)
    offers = instant_offer_counts(kept)
    charged = charge_history(events)
    lifetime = lifetime_revenue(charged, folded)
    out = kept
    if people is not None:
        out = out.join(people, ["variant_id", "unified_id"], "left_semi")
        offers = offers.join(people, ["variant_id", "unified_id"], "left_semi")
    out = null_to(join_null_safe(out, lifetime, VKEY, "left").join(offers, ["variant_id", "unified_id"], "left"),
                  {"lifetime_revenue": 0.0, "has_pro_instant_offer": 0, "has_book_instant_offer": 0})
    return out.select("variant_id", *FACT_COLUMNS)
