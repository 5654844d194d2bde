"""Comparisons of variations beyond the daily measures, for every valid experiment, client and segment in one job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortflow import settings as S
from cohortflow.functions.columns import join_null_safe
from cohortflow.operators import subscriptions as SUB
from cohortflow.operators.measures import SCOPE
from cohortflow.operators.significance import pvalue_against_control
from cohortflow.plans.jobs import catalog_run, tables
from cohortflow.plans.pipeline import Run, materialize
from cohortflow.settings import Settings

GROUP = [*SCOPE, "variation"]
MONTH = 30 * S.DAY


def _enrolled(run: Run) -> DataFrame:
    return materialize(run.enrolments().select("variant_id", *GROUP, "unified_id", F.col("exp_start_dt").alias("t0")), "enrolled")


def _bernoulli(share: str) -> Column:
    return F.col(share) * (1 - F.col(share))


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, 1))


def active_subscriptions(enrolled: DataFrame, lifecycles: DataFrame) -> DataFrame:
    """Enrolments with each recurring subscription that was paid for and neither cancelled nor refunded when the person enrolled."""
    t0 = F.col("t0")
    running = ((F.col("is_otp") == 0) & F.col("subscribed_dt").between(1, t0 - 1) & F.col("charge_dt").between(1, t0)
               & ~F.col("cancel_dt").between(1, t0) & ~F.col("refund_dt").between(1, t0))
    return enrolled.join(lifecycles.where(F.col("unified_id") > 0), ["variant_id", "unified_id"]).where(running)


def active_subscription_churn(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    """How people who already paid for a subscription cancelled or renewed it in the 30 days after they enrolled."""
    run = catalog_run(tables(spark, base_dir), settings)
    active = materialize(active_subscriptions(_enrolled(run), run.lifecycles())
                         .select(*GROUP, "unified_id", "t0", "cancel_dt", "swf_class", "lower_date", *SUB.KEY), "active")
    after = lambda second: (second > F.col("t0")) & (second <= F.col("t0") + MONTH)
    charges = run.charges().select("swf_class", *SUB.KEY, "date", F.unix_seconds("datetime").alias("second")).distinct()
    renewed = (join_null_safe(active, charges, ["swf_class", *SUB.KEY], "inner")
               .where((F.col("date") >= F.col("lower_date")) & after(F.col("second")))
               .select(*GROUP, "unified_id", *SUB.KEY).distinct().groupBy(*GROUP).agg(F.count(F.lit(1)).alias("charged")))
    counts = active.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("active"), _count(after(F.col("cancel_dt"))).alias("canceled"))
    shares = (counts.join(renewed, GROUP, "left").withColumn("charged", F.coalesce("charged", F.lit(0)).cast("bigint"))
              .withColumn("cancel_share", F.col("canceled") / F.col("active")).withColumn("charge_share", F.col("charged") / F.col("active")))
    return shares.select(*GROUP, "active", "canceled", "charged", "cancel_share", "charge_share", *[
        pvalue_against_control(f"{x}_share", _bernoulli(f"{x}_share"), "active", SCOPE).alias(f"{x}_pvalue") for x in ("cancel", "charge")])


def subscription_product_mix(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    """How the subscriptions that began within a week of enrolment are distributed over store products."""
    rows = catalog_run(tables(spark, base_dir), settings).flags().where("matched and in7")
    total = lambda c, condition: F.sum(F.when(condition, F.col(c)).otherwise(0.0))
    mix = rows.groupBy(*GROUP, "product_id").agg(
        F.count_distinct(F.struct("subscription_id")).alias("subscriptions"),  # in a struct, null counts as a value
        F.count_distinct("unified_id").alias("people"),
        (total("revenue", F.col("paid")) - total("refund_revenue", F.col("paid") & F.col("ref"))).alias("revenue"))
    every = F.sum("subscriptions").over(Window.partitionBy(*GROUP))
    return mix.withColumn("share", 100 * F.col("subscriptions") / every)


def adjusted_means(people: DataFrame) -> DataFrame:
    """Means of ``y`` per scope and variation, as they are and without what ``x``, known before exposure, explains.

    ``people`` has one row per enrolment. The adjusted value is y - theta * (x - mean(x)) with
    theta = cov(x, y) / var(x) over the scope, which keeps the expected difference but lowers its variance.
    """
    scope = people.groupBy(*SCOPE).agg(
        F.avg("x").alias("mean_x"),
        F.when(F.min("x") < F.max("x"), F.covar_pop("x", "y") / F.var_pop("x")).otherwise(0.0).alias("theta"))
    adjusted = people.join(scope, SCOPE).withColumn("z", F.col("y") - F.col("theta") * (F.col("x") - F.col("mean_x")))
    means = adjusted.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("people"), F.avg("y").alias("revenue_mean"), F.avg("z").alias("adjusted_mean"),
        F.var_samp("y").alias("var_y"), F.var_samp("z").alias("var_z"))  # null for a single person
    spread = lambda c: F.when(F.col(c) < 1e-9, 0.0).otherwise(F.col(c))
    return means.select(*GROUP, "people", "revenue_mean", "adjusted_mean",
                        pvalue_against_control("revenue_mean", spread("var_y"), "people", SCOPE).alias("pvalue"),
                        pvalue_against_control("adjusted_mean", spread("var_z"), "people", SCOPE).alias("adjusted_pvalue"))


def experiment_adjusted_revenue(spark, base_dir, settings: Settings = S.DEFAULTS) -> DataFrame:
    """Each variation's effect on revenue per person, after removing what spending in the 30 days before exposure explains."""
    t = tables(spark, base_dir)
    run = catalog_run(t, settings)
    rows = run.flags()
    money = lambda c: F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0))
    bought = F.col("matched") & F.col("in7") & F.col("paid")
    value = F.when(bought, money("revenue") - F.when(F.col("ref"), money("refund_revenue")).otherwise(0.0)).otherwise(0.0)
    people = materialize(rows.groupBy(*GROUP, "unified_id", "t0").agg(F.sum(value).alias("y")), "people")
    enrolled = people.select("unified_id", "t0").distinct()
    charges = t.subscription_events.where((F.col("event") == "Charged") & (F.col("unified_id") > 0)).distinct()
    before = (charges.select("unified_id", "datetime", money("usd_price").alias("price")).join(enrolled, "unified_id")
              .where((F.col("datetime") >= F.timestamp_seconds(F.col("t0") - MONTH)) & (F.col("datetime") < F.timestamp_seconds("t0")))
              .groupBy("unified_id", "t0").agg(F.sum("price").alias("x")))
    return adjusted_means(people.join(before, ["unified_id", "t0"], "left").withColumn("x", F.coalesce("x", F.lit(0.0))))


def first_after(people: DataFrame, events: DataFrame, after: str, name: str) -> DataFrame:
    """``people`` with the earliest of their client's events from the second ``after`` to a week after enrolment, or null."""
    found = (people.join(events, ["client", "unified_id"]).where(F.col("second").between(F.col(after), F.col("t0") + S.WEEK))
             .groupBy(*GROUP, "unified_id").agg(F.min("second").alias(name)))
    return people.join(found, [*GROUP, "unified_id"], "left")


def experiment_funnel(spark, base_dir, first: str = "Paywall View", second: str = "Purchase Tap", settings: Settings = S.DEFAULTS) -> DataFrame:
    """How many people of each variation get from exposure over two app events to a subscription, and to paying for it."""
    t = tables(spark, base_dir)
    run = catalog_run(t, settings)
    log = t.app_events.where(F.col("source") != S.WEB_CLIENT).select("source", "unified_id", "event", "datetime").union(
        t.web_events.where(F.col("source") == S.WEB_CLIENT).select("source", "unified_id", "event", "datetime"))
    events = lambda name: log.where(F.col("event") == name).select(
        F.col("source").alias("client"), "unified_id", F.unix_seconds("datetime").alias("second")).distinct()
    rows = run.flags()
    people = rows.select(*GROUP, "unified_id", "t0").distinct()
    reached = first_after(first_after(people, events(first), "t0", "t1"), events(second), "t1", "t2")
    bought = rows.where("matched").select(*GROUP, "unified_id", F.col("subscribed_dt").alias("t3"), "paid")
    in_time = F.col("t3").between(F.col("t2"), F.col("t0") + S.WEEK)
    step = (F.when(F.max(in_time & F.col("paid")), 4).when(F.max(in_time), 3).when(F.first("t2").isNotNull(), 2)
            .when(F.first("t1").isNotNull(), 1).otherwise(0))
    last = reached.join(bought, [*GROUP, "unified_id"], "left").groupBy(*GROUP, "unified_id").agg(step.alias("last"))
    steps = last.groupBy(*GROUP).agg(*[_count(F.col("last") >= i).alias(f"s{i}") for i in range(5)])
    each = F.explode(F.array(*[F.struct(F.lit(i).alias("step"), F.col(f"s{i}").alias("people")) for i in range(5)])).alias("e")
    shares = steps.select(*GROUP, F.col("s0").alias("n"), each).select(*GROUP, "n", "e.*").withColumn("share", F.col("people") / F.col("n"))
    return shares.select(*GROUP, "step", "people", "share", pvalue_against_control("share", _bernoulli("share"), "n", [*SCOPE, "step"]).alias("pvalue"))
