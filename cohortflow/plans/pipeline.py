"""The experiment pipeline as one lazy plan keyed by scope.

scopes -> exposure scan -> first exposure per day -> segment filter -> first-day
enrolment; billing scan -> lifecycle fold per variant -> facts; enrolments x facts ->
flags -> 41 daily measures -> densify -> cumulative -> ratio metrics -> z-tests.

The same functions serve one experiment and client (a plan with one scope) and every
experiment of the catalog (a plan with all scopes), so the logs are scanned once
whatever the number of experiments.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.functions.columns import join_null_safe, null_to
from cohortflow.operators import enrolment as E
from cohortflow.operators import measures as M
from cohortflow.operators import subscriptions as SUB
from cohortflow.operators.cumulative import cumulative_table, densify_daily
from cohortflow.operators.significance import CATALOG, Metric, significance_table
from cohortflow.plans.predicates import lenient_casts
from cohortflow.plans.scopes import ScopePlan, scopes_for_experiment
from cohortflow.settings import Settings
from cohortflow.sinks.storage import materialize
from cohortflow.sources.tables import Tables

SCOPE = ["exp_id", "client", "segment"]


@dataclass
class Run:
    """A compiled scope plan bound to its input tables."""

    tables: Tables
    plan: ScopePlan
    settings: Settings = S.DEFAULTS
    _billing: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def scopes(self) -> DataFrame:
        return self.plan.frame(self.spark)

    # ---- enrolment ------------------------------------------------------
    def daily_exposures(self, segments: bool = True, web_kind: str = E.WEB) -> DataFrame:
        """First exposure per scope, day, person and variation (segment filters applied)."""
        scopes = self.scopes()
        app_clients = [c for c in self.plan.clients() if c != S.WEB_CLIENT]
        parts = []
        if app_clients:
            with lenient_casts(self.spark):
                rows = E.exposure_rows(self.tables.app_events, self.plan, scopes, E.APP, segments, app_clients)
            parts.append(E.first_exposure(rows, web=False))
        if S.WEB_CLIENT in self.plan.clients():
            with lenient_casts(self.spark):
                rows = E.exposure_rows(self.tables.web_events, self.plan, scopes, web_kind, segments, [S.WEB_CLIENT])
            parts.append(E.first_exposure(rows, web=True))
        if not parts:
            rows = E._empty_exposure(self.tables.app_events, False)
            parts.append(E.first_exposure(rows))
        daily = parts[0]
        for p in parts[1:]:
            daily = daily.unionByName(p)
        if segments:
            with lenient_casts(self.spark):
                daily = E.daily_segment_filter(daily, self.plan, scopes, self.settings.compat)
        return daily

    def enrolments(self, segments: bool = True, web_kind: str = E.WEB) -> DataFrame:
        """First-day enrolments of every scope, with scope_id and variant_id."""
        enrolled = E.enrol_first_day(self.daily_exposures(segments, web_kind))
        variants = F.broadcast(self.scopes().select("scope_id", "variant_id"))
        return enrolled.join(variants, "scope_id")

    # ---- subscriptions --------------------------------------------------
    def billing_events(self) -> DataFrame:
        """Lifecycle billing events from the earliest look-back start, one row per ``swf_class`` they belong to.

        A segment's billing predicate selects rows, so each distinct predicate is a class;
        variants without one share class -1. The log is read once: every event is stored
        with the classes it passes, and all later steps read that table.
        """
        if self._billing is None:
            events = SUB.lifecycle_events(self.tables.subscription_events)
            lowest = self.plan.billing_lower_date()
            if lowest is None:
                return events.limit(0).withColumn("swf_class", F.lit(-1))
            classes = sorted({v[3] if v[3] is not None else -1 for v in self.plan.variants})
            with lenient_casts(self.spark):
                passed = [F.lit(-1) if c == -1 else F.when(F.expr(self.plan.predicates["swf"][c]).cast("boolean"), F.lit(c))
                          for c in classes]
                tagged = (events.where(F.col("date") >= F.lit(lowest))
                          .withColumn("swf_classes", F.array_compact(F.array(*passed))).where(F.size("swf_classes") > 0))
                self._billing = materialize(tagged, "billing")
        return self._billing.withColumn("swf_class", F.explode("swf_classes")).drop("swf_classes")

    def charges(self) -> DataFrame:
        """Charges (class, key, date, datetime, adjusted price)."""
        return (self.billing_events().where(F.col("event") == "Charged")
                .select("swf_class", *SUB.KEY, "date", "datetime", SUB.intro_adjusted("product_id", "usd_price").alias("price")))

    def lifecycles(self) -> DataFrame:
        """Kept subscription lifecycles per variant, with the variant's ``swf_class`` and dates.

        Billing events fold once per key and date into suffix folds; each variant then
        picks, per subscription, the suffix row that starts at its own look-back date.
        """
        variants = self.plan.variants_frame(self.spark).withColumn("swf_class", F.coalesce("swf_id", F.lit(-1))).drop("swf_id")
        life = SUB.variant_lifecycles(SUB.suffix_folds(self.billing_events()), variants)
        with lenient_casts(self.spark):
            return life.where(~F.lower(F.col("funnel_source")).contains("email") & self.plan.predicate("shf"))

    def subscription_facts(self, people: DataFrame | None = None) -> DataFrame:
        """Kept subscription facts per variant, optionally only for the given people."""
        kept = self.lifecycles()
        offers = SUB.instant_offer_counts(kept)
        if people is not None:
            kept = kept.join(people, ["variant_id", "unified_id"], "left_semi")
            offers = offers.join(people, ["variant_id", "unified_id"], "left_semi")
        lifetime = SUB.variant_lifetime_revenue(kept, self.charges())
        out = null_to(join_null_safe(kept, lifetime, SUB.VKEY, "left")
                      .join(offers, ["variant_id", "unified_id"], "left"),
                      {"lifetime_revenue": 0.0, "has_pro_instant_offer": 0, "has_book_instant_offer": 0})
        return out.select("variant_id", *SUB.FACT_COLUMNS)

    # ---- measures -------------------------------------------------------
    def attributed(self, enrolled: DataFrame | None = None) -> DataFrame:
        enrolled = materialize(self.enrolments(), "enrolled") if enrolled is None else enrolled
        people = enrolled.select("variant_id", "unified_id").distinct()
        facts = self.subscription_facts(people)
        return M.attribute_subscriptions(enrolled, facts)

    def flags(self, enrolled: DataFrame | None = None) -> DataFrame:
        """Flagged enrolment x subscription rows, written once to the shared checkpoint folder.

        Every daily measure branch reads these rows; materialising them means the event
        and billing logs are scanned once, not once per branch.
        """
        return materialize(M.with_flags(self.attributed(enrolled), self.settings), "flags")

    def daily_metrics(self, enrolled: DataFrame | None = None) -> DataFrame:
        return materialize(M.daily_measures(self.flags(enrolled), self.settings), "daily")

    def cross_device_metrics(self, enrolled: DataFrame | None = None) -> DataFrame:
        enrolled = materialize(self.enrolments(), "enrolled") if enrolled is None else enrolled
        facts = self.subscription_facts()
        rows = materialize(M.with_flags(M.cross_device_rows(enrolled, facts), self.settings))
        return materialize(M.daily_measures(rows, self.settings, person="enrol_account_id",
                                            installs_are_members=True))

    def cumulative(self, daily: DataFrame | None = None) -> DataFrame:
        daily = self.daily_metrics() if daily is None else daily
        dense = densify_daily(daily, M.MEASURES, SCOPE)
        return cumulative_table(dense, M.MEASURES, SCOPE)

    def significance(self, cumulative: DataFrame | None = None, catalog: Iterable[Metric] = CATALOG) -> DataFrame:
        cumulative = self.cumulative() if cumulative is None else cumulative
        return significance_table(cumulative, None, self.settings.control_variation, self.settings.alpha,
                                  catalog, keys=SCOPE)


def single_scope_run(tables: Tables, exp_id: int, client: str, settings: Settings = S.DEFAULTS,
                     segment: str = S.DEFAULT_SEGMENT, options: dict | None = None) -> Run:
    """Run for one experiment and client with one segment (everyone, unless options say otherwise)."""
    scopes = scopes_for_experiment(tables.experiments, tables.experiment_windows, exp_id, [client], settings,
                                   segment, options)
    return Run(tables, ScopePlan.compile(scopes, settings.billing_lookback_days), settings)
