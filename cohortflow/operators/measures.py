"""Daily measures per cohort date and variation.

Enrolments are joined to the subscription facts of their experiment, every joined row
gets its timing and type flags once (``daily_flags``), and the 41 measures come from
three grouped aggregates over those rows:

* per person: ``max`` of each person-level flag, then a sum per day (distinct people);
* per subscription key (subscription_id, product_id): ``max`` of each flag, then a sum
  per day (distinct subscriptions, exact even when two people share a key);
* per day directly: revenue sums and the row-level variances (algebraic aggregates).

This replaces 27 ``count(DISTINCT ...)`` calls, which Spark would plan as an ``Expand``
multiplying every row, by plain partial/final aggregates that combine map-side. The
join of enrolments and subscriptions is shared by all branches through exchange reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.functions.columns import null_to, utc_date
from cohortflow.settings import Settings

SCOPE = ["exp_id", "client", "segment"]
DAY = [*SCOPE, "dt", "variation"]

COUNT_MEASURES = ["members", "install_cnt", "subscriber_cnt", "otp_owner_cnt", "access_owner_cnt",
                  "access_instant_cnt", "access_ex_trial_cnt", "access_trial_cnt", "access_otp_cnt",
                  "subscriptions_cnt", "access_cnt", "trial_subscriber_cnt", "active_trial_cnt",
                  "pending_trial_cnt", "charged_trial_cnt", "any_charged_trial_cnt", "active_charged_trial_cnt",
                  "cancel_trial_cnt", "trial_buyer_cnt", "late_charged_cnt", "subscribe_buyer_cnt", "buyer_cnt",
                  "subscription_charge_cnt", "charge_cnt", "refund_14d_cnt", "pending_14d_charge_cnt",
                  "cancel_14d_cnt", "cancel_1m_cnt", "recurrent_charge_cnt", "upgrade_cnt"]
SUM_MEASURES = ["revenue", "refund_revenue", "recurrent_revenue", "trial_revenue", "active_trial_revenue",
                "lifetime_revenue", "upgrade_revenue"]
VARIANCE_MEASURES = ["arpu_var", "lifetime_arpu_var", "arppu_var", "subscriptions_per_user_var"]
MEASURES = COUNT_MEASURES + SUM_MEASURES + VARIANCE_MEASURES

FLAG_COLUMNS = ["dt", "variation", "unified_id", "enrol_account_id", "matched", "subscription_id", "product_code",
                "product_id", "t0", "subscribed_dt", "charge_dt", "cancel_dt", "refund_dt", "upgrade_dt",
                "first_charge_expected_dt", "trial", "service_name", "has_pro_instant_offer",
                "has_book_instant_offer", "revenue", "refund_revenue", "lifetime_revenue", "upgrade_revenue",
                "in7", "pre", "sub", "otp", "is_trial", "same", "paid", "ref"]

_FACT_DEFAULTS = {
    "subscription_id": "", "product_code": "", "product_id": "", "platform": "", "funnel_source": "",
    "service_name": "", "subscribed_dt": 0, "charge_dt": 0, "cancel_dt": 0, "refund_dt": 0, "upgrade_dt": 0,
    "first_charge_expected_dt": 0, "trial": 0, "user_id": 0, "payment_account_id": 0, "duration_count": 0,
    "is_otp": 0, "revenue": 0.0, "refund_revenue": 0.0, "lifetime_revenue": 0.0, "upgrade_revenue": 0.0,
    "has_pro_instant_offer": 0, "has_book_instant_offer": 0,
}


def attribute_subscriptions(enrolments: DataFrame, facts: DataFrame, by: str = "unified_id") -> DataFrame:
    """Left-join enrolment rows to the subscription facts of their variant.

    ``enrolments`` carry exp_id, client, segment, variant_id, unified_id, variation,
    exp_start_dt and payment_account_id, one row per (scope, person, variation);
    ``facts`` carry variant_id and the fact columns, one row per (variant, subscription
    key). Both are distinct by construction, so no de-duplicating shuffle is needed.
    Id 0 never enrols, so the facts' id-0 rows are dropped before the shuffle.
    An unmatched enrolment keeps one row of defaults ('' and 0); a matching subscription
    keeps its own values, so a null subscription id stays apart from an empty one.
    """
    left = enrolments.select(*SCOPE, "variant_id", "unified_id", "variation", "exp_start_dt",
                             F.col("payment_account_id").alias("enrol_account_id"))
    right = (facts.where(F.col("unified_id") > 0).drop("user_id", "payment_account_id")
             .withColumn("matched", F.lit(True)))
    joined = left.join(right, ["variant_id", by], "left")
    unmatched = F.col("matched").isNull()
    filled = [F.when(unmatched, F.lit(_FACT_DEFAULTS[c]).cast(joined.schema[c].dataType)).otherwise(F.col(c)).alias(c)
              if c in _FACT_DEFAULTS else F.col(c) for c in joined.columns]
    return null_to(joined.select(*filled), {"matched": False}).withColumn("dt", utc_date("exp_start_dt"))


def cross_device_rows(enrolments: DataFrame, facts: DataFrame) -> DataFrame:
    """Enrolments joined to other identities' subscriptions through the same payment account."""
    left = (enrolments.where(F.col("payment_account_id") > 0)
            .select(*SCOPE, "variant_id", "unified_id", "variation", "exp_start_dt",
                    F.col("payment_account_id").alias("enrol_account_id"))
            .distinct())
    right = (facts.where(F.col("payment_account_id") > 0)
             .withColumnRenamed("unified_id", "sub_unified_id")
             .drop("user_id").withColumn("matched", F.lit(True)).distinct())
    joined = left.join(right, (left["variant_id"] == right["variant_id"])
                       & (left["enrol_account_id"] == right["payment_account_id"])
                       & (left["unified_id"] != right["sub_unified_id"]))
    return (joined.drop(right["variant_id"]).drop("payment_account_id", "sub_unified_id")
            .withColumn("dt", utc_date("exp_start_dt")))


def with_flags(rows: DataFrame, settings: Settings = S.DEFAULTS) -> DataFrame:
    """Add the timing and type flags of each joined row (all ranges inclusive)."""
    t0, sdt, cdt = F.col("exp_start_dt"), F.col("subscribed_dt"), F.col("charge_dt")
    fce = F.col("first_charge_expected_dt")
    return (rows
            .withColumn("t0", t0)
            .withColumn("in7", sdt.between(t0, t0 + settings.in_window_seconds))
            .withColumn("pre", sdt < t0)
            .withColumn("sub", F.col("is_otp") == 0)
            .withColumn("otp", F.col("is_otp") == 1)
            .withColumn("is_trial", F.col("trial") > 0)
            .withColumn("same", utc_date(cdt) == utc_date(sdt))
            .withColumn("paid", cdt.between(sdt, fce + S.DAY))
            .withColumn("ref", F.col("refund_dt").between(cdt, cdt + settings.refund_window_seconds)))


def _conditions(settings: Settings) -> tuple[dict[str, Column], dict[str, Column]]:
    """Person-level (U) and subscription-level (K) conditions of the count measures."""
    c = F.col
    in7, pre, sub, otp, is_trial, same, paid, ref = (c(x) for x in
                                                     ("in7", "pre", "sub", "otp", "is_trial", "same", "paid", "ref"))
    trial_sub = sub & is_trial & ~same
    t0, sdt, cdt, fce = c("t0"), c("subscribed_dt"), c("charge_dt"), c("first_charge_expected_dt")
    now = settings.as_of_epoch
    service = F.lower(c("service_name"))
    offer = ((c("has_pro_instant_offer") > 0) & service.contains("pro")) | \
            ((c("has_book_instant_offer") > 0) & service.contains("book"))
    week = settings.in_window_seconds
    people = {
        "subscriber_cnt": in7 & sub,
        "otp_owner_cnt": in7 & otp,
        "access_owner_cnt": in7,
        "trial_subscriber_cnt": in7 & trial_sub,
        "trial_buyer_cnt": in7 & trial_sub & paid,
        "subscribe_buyer_cnt": in7 & sub & paid,
        "buyer_cnt": in7 & paid,
    }
    subs = {
        "access_instant_cnt": in7 & sub & same & (c("trial") == 0),
        "access_ex_trial_cnt": in7 & sub & is_trial & same,
        "access_trial_cnt": in7 & trial_sub,
        "access_otp_cnt": in7 & otp,
        "active_trial_cnt": pre & trial_sub & (fce > t0) & ((cdt == 0) | (cdt > t0)),
        "pending_trial_cnt": in7 & trial_sub & (c("cancel_dt") < sdt) & (fce > now),
        "charged_trial_cnt": in7 & trial_sub & paid,
        "any_charged_trial_cnt": in7 & trial_sub & (paid | offer),
        "active_charged_trial_cnt": pre & sub & ~same & paid,
        "cancel_trial_cnt": in7 & sub & is_trial & (cdt == 0) & c("cancel_dt").between(sdt, fce + S.DAY),
        "late_charged_cnt": in7 & sub & (cdt > fce + S.DAY),
        "subscription_charge_cnt": in7 & sub & paid,
        "refund_14d_cnt": in7 & paid & ref,
        "pending_14d_charge_cnt": in7 & sub & paid & (cdt > now - settings.refund_window_seconds),
        "cancel_14d_cnt": in7 & paid & c("cancel_dt").between(cdt, cdt + settings.refund_window_seconds),
        "cancel_1m_cnt": in7 & paid & c("cancel_dt").between(cdt, cdt + settings.cancel_month_seconds),
        "recurrent_charge_cnt": (pre & (cdt >= sdt)) if settings.compat else (c("matched") & pre & (cdt >= sdt)),
        "upgrade_cnt": c("upgrade_dt").between(t0, t0 + week),
        "spu_key": c("matched") & in7 & sub,
    }
    return people, subs


def _sum_if(cond: Column, x: str) -> Column:
    return F.sum(F.when(cond, F.col(x)).otherwise(F.lit(0.0)))


def daily_measures(flags: DataFrame, settings: Settings = S.DEFAULTS, person: str = "unified_id",
                   installs_are_members: bool = False) -> DataFrame:
    """The 41 measures per scope, cohort date and variation from flagged rows.

    ``person`` names the column that identifies a person (the payment account for
    cross-device rows, where installs equal members).
    """
    people, subs = _conditions(settings)
    c = F.col
    in7, pre, sub, paid, ref = c("in7"), c("pre"), c("sub"), c("paid"), c("ref")
    trial_sub = sub & c("is_trial") & ~c("same")
    week = settings.in_window_seconds

    if settings.exact_distinct:
        # Branch 1: per person, then per day.
        per_person = flags.groupBy(*DAY, person).agg(
            *[F.max(cond.cast("int")).alias(name) for name, cond in people.items()],
            F.max("enrol_account_id").alias("enrol_account_id"))
        if installs_are_members:
            install = F.count(F.lit(1))
        elif settings.compat:
            install = F.count_distinct(c("enrol_account_id"))
        else:
            install = F.count_distinct(F.when(c("enrol_account_id") > 0, c("enrol_account_id")))
        by_people = per_person.groupBy(*DAY).agg(
            F.count(F.lit(1)).alias("members"), install.alias("install_cnt"),
            *[F.sum(name).cast("long").alias(name) for name in people])

        # Branch 2: per subscription key, then per day.
        per_key = flags.groupBy(*DAY, "subscription_id", "product_id").agg(
            *[F.max(cond.cast("int")).alias(name) for name, cond in subs.items() if name != "spu_key"])
        by_keys = per_key.groupBy(*DAY).agg(
            *[F.sum(name).cast("long").alias(name) for name in subs if name != "spu_key"])
    else:
        # HyperLogLog distinct counts in one pass over the rows, for speed over exactness.
        by_people, by_keys = _approximate_counts(flags, people, subs, person, installs_are_members,
                                                 settings.compat), None

    # Branch 3: recurring subscriptions per person within the week, for their variance.
    pairs = (flags.where(subs["spu_key"]).select(*DAY, person, "subscription_id", "product_id").distinct()
             .groupBy(*DAY, person).agg(F.count(F.lit(1)).alias("x")))
    spu = pairs.groupBy(*DAY).agg(F.sum("x").alias("spu_s"), F.sum(c("x") * c("x")).alias("spu_q"))

    # Branch 4: row-level sums and variances.
    refund = F.when(in7 & paid & ref, c("refund_revenue")).otherwise(F.lit(0.0))
    x = F.when(in7 & sub & paid, c("revenue")).otherwise(F.lit(0.0)) - refund
    lx = F.when(in7 & sub & paid, c("lifetime_revenue")).otherwise(F.lit(0.0)) - refund
    upgrade_in = c("upgrade_dt").between(c("t0"), c("t0") + week)
    by_rows = flags.groupBy(*DAY).agg(
        _sum_if(in7 & paid & ref, "refund_revenue").alias("refund_revenue"),
        _sum_if(in7 & paid, "revenue").alias("_revenue_gross"),
        _sum_if(in7 & paid, "lifetime_revenue").alias("_lifetime_gross"),
        _sum_if(pre & (c("charge_dt") >= c("subscribed_dt")), "revenue").alias("recurrent_revenue"),
        _sum_if(in7 & trial_sub & paid, "revenue").alias("trial_revenue"),
        _sum_if(pre & trial_sub & paid, "revenue").alias("active_trial_revenue"),
        _sum_if(upgrade_in, "upgrade_revenue").alias("upgrade_revenue"),
        F.var_samp(x).alias("arpu_var"),
        F.var_samp(lx).alias("lifetime_arpu_var"),
        F.var_samp(F.when(in7 & sub & paid, x)).alias("arppu_var"),
    )

    out = by_people if by_keys is None else by_people.join(by_keys, DAY, "left")
    out = (out.join(by_rows, DAY, "left").join(spu, DAY, "left")
           .transform(lambda d: null_to(d, {"spu_s": 0, "spu_q": 0})))
    n = c("members").cast("double")
    spu_var = F.when(n > 1, (c("spu_q") - c("spu_s") * c("spu_s") / n) / (n - 1))
    return out.select(
        *DAY,
        "members", "install_cnt", "subscriber_cnt", "otp_owner_cnt", "access_owner_cnt",
        "access_instant_cnt", "access_ex_trial_cnt", "access_trial_cnt", "access_otp_cnt",
        (c("access_instant_cnt") + c("access_ex_trial_cnt") + c("access_trial_cnt")).alias("subscriptions_cnt"),
        (c("access_instant_cnt") + c("access_ex_trial_cnt") + c("access_trial_cnt")
         + c("access_otp_cnt")).alias("access_cnt"),
        "trial_subscriber_cnt", "active_trial_cnt", "pending_trial_cnt", "charged_trial_cnt",
        "any_charged_trial_cnt", "active_charged_trial_cnt", "cancel_trial_cnt", "trial_buyer_cnt",
        "late_charged_cnt", "subscribe_buyer_cnt", "buyer_cnt", "subscription_charge_cnt",
        (c("subscription_charge_cnt") + c("access_otp_cnt")).alias("charge_cnt"),
        "refund_14d_cnt", "pending_14d_charge_cnt", "cancel_14d_cnt", "cancel_1m_cnt",
        "recurrent_charge_cnt", "upgrade_cnt",
        (c("_revenue_gross") - c("refund_revenue")).alias("revenue"),
        "refund_revenue", "recurrent_revenue", "trial_revenue", "active_trial_revenue",
        (c("_lifetime_gross") - c("refund_revenue")).alias("lifetime_revenue"),
        "upgrade_revenue", "arpu_var", "lifetime_arpu_var", "arppu_var",
        spu_var.alias("subscriptions_per_user_var"),
    )


def _approximate_counts(flags: DataFrame, people: dict, subs: dict, person: str, installs_are_members: bool,
                        compat: bool) -> DataFrame:
    """Person and subscription counts per day as HyperLogLog estimates (relative error about 1%)."""
    c = F.col
    key = F.struct("subscription_id", "product_id")
    if installs_are_members:
        install = F.approx_count_distinct(person, 0.01)
    elif compat:
        install = F.approx_count_distinct("enrol_account_id", 0.01)
    else:
        install = F.approx_count_distinct(F.when(c("enrol_account_id") > 0, c("enrol_account_id")), 0.01)
    return flags.groupBy(*DAY).agg(
        F.approx_count_distinct(person, 0.01).alias("members"), install.alias("install_cnt"),
        *[F.approx_count_distinct(F.when(cond, c(person)), 0.01).alias(name) for name, cond in people.items()],
        *[F.approx_count_distinct(F.when(cond, key), 0.01).alias(name) for name, cond in subs.items()
          if name != "spu_key"])


def merge_populations(direct: DataFrame, cross: DataFrame) -> DataFrame:
    """Direct plus cross-device daily measures: counts add, members and installs stay direct.

    Variances pool: with both sides holding at least two members the classic pooled
    formula applies, otherwise the side with enough data wins, and under two overall
    the variance is 0.
    """
    keys = [k for k in DAY if k in direct.columns]
    x = cross.select(*keys, *[F.col(m).alias(f"x_{m}") for m in MEASURES if m in cross.columns])
    j = direct.join(x, keys, "left")
    fill = {f"x_{m}": 0 for m in COUNT_MEASURES}
    fill.update({f"x_{m}": 0.0 for m in SUM_MEASURES + VARIANCE_MEASURES})
    j = null_to(j, fill)
    c = F.col

    def pooled(v: str, m: str, r: str, total_m: Column) -> Column:
        dm, xm = c(m).cast("double"), c(f"x_{m}").cast("double")
        dv, xv = F.coalesce(c(v), F.lit(0.0)), F.coalesce(c(f"x_{v}"), F.lit(0.0))
        rr = c(r) + c(f"x_{r}")
        mean = rr / total_m
        both = ((dm - 1) * dv + (xm - 1) * xv + dm * F.pow(c(r) / dm - mean, 2)
                + xm * F.pow(c(f"x_{r}") / xm - mean, 2)) / (total_m - 1)
        return (F.when(total_m < 2, F.lit(0.0)).when(xm < 2, dv).when(dm < 2, xv).otherwise(both))

    members_total = c("members").cast("double")
    charge_total = (c("charge_cnt") + c("x_charge_cnt")).cast("double")
    cols = []
    for m in MEASURES:
        if m in ("members", "install_cnt", "subscriptions_per_user_var"):
            cols.append(c(m).alias(m))
        elif m == "arpu_var":
            cols.append(pooled("arpu_var", "members", "revenue", members_total).alias(m))
        elif m == "lifetime_arpu_var":
            cols.append(pooled("lifetime_arpu_var", "members", "lifetime_revenue", members_total).alias(m))
        elif m == "arppu_var":
            cols.append(pooled("arppu_var", "charge_cnt", "revenue", charge_total).alias(m))
        else:
            cols.append((c(m) + c(f"x_{m}")).alias(m))
    return j.select(*keys, *cols)


def daily_members_approx(enrolments: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct people per scope, cohort date and variation (HyperLogLog++)."""
    return (enrolments.withColumn("dt", utc_date("exp_start_dt"))
            .groupBy(*DAY).agg(F.approx_count_distinct("unified_id", relative_sd).alias("_a"),
                               F.count(F.lit(1)).alias("_n"))
            .select(*DAY, F.least("_a", "_n").cast("long").alias("members_approx")))
