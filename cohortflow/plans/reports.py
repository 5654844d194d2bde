"""Experiment reports: from the raw logs to stored significance tables, for one experiment or all due ones.

A report takes the folder of its result tables. Runs that name the same folder continue its tables;
without one, each run starts its own. Besides the results a folder holds the enrolments, the
cumulative measures, and what could not run with the reasons.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.operators import enrolment as E
from cohortflow.operators import experiments as X
from cohortflow.operators import measures as M
from cohortflow.operators import significance as T
from cohortflow.operators.cumulative import to_long
from cohortflow.plans.jobs import DEFAULT_DOMAIN, FLAGSHIP_EXPERIMENT, append_new_people, tables
from cohortflow.plans.pipeline import Run, materialize
from cohortflow.plans.scopes import ScopePlan, scopes_from_catalog
from cohortflow.schemas import RESULTS, STATISTICS
from cohortflow.settings import Settings
from cohortflow.sinks import storage as ST
from cohortflow.sinks.runs import ContinuedTables
from cohortflow.sources.tables import Tables

REJECTS = "exp_id bigint, client string, segment string, option string, reason string"
RESULT_COLUMNS = [*M.SCOPE, *T.RESULT_COLUMNS]


def run_reports(t: Tables, experiments: DataFrame, exp_ids: Iterable[int], settings: Settings, root: str,
                rejected: DataFrame, catalog: Iterable[T.Metric] = T.CATALOG) -> str:
    """Compute and store the reports of all scopes of these experiments in one plan; returns the run's name.

    ``rejected`` (id, reason) are experiments that were left out. They are stored with the scopes
    whose segment cannot run; neither stops other scopes, and both keep what earlier runs stored.
    """
    spark = t.spark
    store = ContinuedTables(spark, root)
    run_name = store.new_run()
    scopes = scopes_from_catalog(experiments, t.experiment_windows, settings, list(exp_ids))
    plan = ScopePlan.compile(scopes, settings.billing_lookback_days)
    nothing = F.lit(None).cast("string")
    whole = rejected.select(F.col("id").alias("exp_id"), nothing.alias("client"), nothing.alias("segment"), nothing.alias("option"), "reason")
    whole.unionByName(spark.createDataFrame(plan.rejects, REJECTS)).write.parquet(f"{root}/rejects/run={run_name}")
    if not plan.scopes:
        return run_name
    run = Run(t, plan, settings)
    enrolled = materialize(run.enrolments(), "enrolled")
    append_new_people(E.as_enrolments(enrolled), f"{root}/enrolments")
    wide = materialize(run.cumulative(run.daily_metrics(enrolled)), "cumulative")
    store.write(run_name, "exp_stats", to_long(wide, M.MEASURES, [*M.SCOPE, "dt", "variation"]))
    store.write(run_name, "exp_results", ST.conform_output(run.significance(wide, catalog)).select(*RESULT_COLUMNS))
    store.commit(run_name, [(s.exp_id, s.client, s.segment) for s in plan.scopes])
    return run_name


def read_results(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Stored result rows with their month: the current ones of all scopes, or of those that ``run`` computed last."""
    found = ContinuedTables(spark, root).read("exp_results", RESULTS)
    found = found if run is None else found.where(F.col("run") == run)
    return found.select(*M.SCOPE, "month", *T.RESULT_COLUMNS)


def read_statistics(spark: SparkSession, root: str) -> DataFrame:
    """The current cumulative measures of all scopes in long form, with their month."""
    return ContinuedTables(spark, root).read("exp_stats", STATISTICS).drop("run")


def experiment_report(spark, base_dir, exp_id=FLAGSHIP_EXPERIMENT, settings: Settings = S.DEFAULTS,
                      target: str | None = None) -> DataFrame:
    """Whole run for one experiment over all its clients and segments, stored and returned."""
    t = tables(spark, base_dir)
    root = target or ST.new_run_dir(spark, "experiment_report")
    one = t.experiments.where(F.col("id") == exp_id)
    rejected = X.unusable_experiments(one, t.experiment_windows, settings)
    ids = [exp_id] if rejected.isEmpty() else []
    return read_results(spark, root, run_reports(t, one, ids, settings, root, rejected)).select(*RESULT_COLUMNS)


def _due(t: Tables, settings: Settings, domain: str | None) -> tuple[list[int], DataFrame]:
    """Ids of the due experiments that can run, and the others with their reasons."""
    due = X.active_experiments(t.experiments, settings, domain)
    rejected = X.experiment_rejects(t.experiments, t.experiment_windows, settings, domain)
    ids = [r["id"] for r in due.join(rejected, ["domain", "id"], "left_anti").select("id").distinct().collect()]
    return sorted(ids), rejected.select("id", "reason")


def experiment_batch(spark, base_dir, domain: str = DEFAULT_DOMAIN, settings: Settings = S.DEFAULTS,
                     target: str | None = None) -> DataFrame:
    """Experiment reports for every due experiment of a domain in one plan; invalid ones are reported."""
    t = tables(spark, base_dir)
    root = target or ST.new_run_dir(spark, "experiment_batch")
    ids, rejected = _due(t, settings, domain)
    return read_results(spark, root, run_reports(t, t.experiments, ids, settings, root, rejected)).select(*RESULT_COLUMNS)


def experiment_results_history(spark, base_dir, times=(S.utc(2026, 5, 1), S.utc(2026, 6, 1)),
                               settings: Settings = S.DEFAULTS, target: str | None = None) -> DataFrame:
    """Every stored result row after reports of all domains at each of ``times`` have continued one table.

    Each run uses the catalogue as edited by then, and computes its scopes from the logs alone.
    """
    t = tables(spark, base_dir)
    root = target or ST.new_run_dir(spark, "experiment_results_history")
    for time in times:
        then = settings.with_(as_of=time)
        ids, rejected = _due(t, then, None)
        run_reports(t, X.as_edited(t.experiments, t.configuration_edits, then), ids, then, root, rejected)
    return read_results(spark, root)


#: Metrics beside the built-in ones.
MORE_METRICS = (
    ("lifetime ARPU", "lifetime_revenue", "members", "lifetime_arpu_var", None, False, None),
    ("upgrade rate", "upgrade_cnt", "members", None, "bernoulli", True, None),
    ("30-day churn", "cancel_1m_cnt", "charge_cnt", None, "bernoulli", True, None),
    ("one-time owners", "otp_owner_cnt", "members", None, "bernoulli", True, ["NXT_IOS", "NXT_ANDROID"]),
    ("donors", "donor_cnt", "members", None, "bernoulli", True, None),
    ("plain revenue", "revenue", "members", None, None, False, None),
)


def custom_metric_catalog(spark, base_dir, definitions: DataFrame | None = None, domain: str = DEFAULT_DOMAIN,
                          settings: Settings = S.DEFAULTS, target: str | None = None) -> DataFrame:
    """The batch run of a domain with a user's own metrics and control variation (``settings.control_variation``).

    ``definitions`` is a table as in ``significance.DEFINITIONS``. Those that cannot be evaluated
    give no rows; ``target``/metric_rejects lists them with the reasons.
    """
    t = tables(spark, base_dir)
    root = target or ST.new_run_dir(spark, "custom_metric_catalog")
    definitions = spark.createDataFrame(MORE_METRICS, T.DEFINITIONS) if definitions is None else definitions
    metrics, unusable = T.compile_metrics(definitions, M.MEASURES)
    ids, rejected = _due(t, settings, domain)
    run = run_reports(t, t.experiments, ids, settings, root, rejected, metrics)
    spark.createDataFrame(unusable, "metric string, reason string").write.parquet(f"{root}/metric_rejects/run={run}")
    return read_results(spark, root, run).select(*RESULT_COLUMNS)


def experiment_power(spark, base_dir, domain: str = DEFAULT_DOMAIN, target_lift: float = 5.0, settings: Settings = S.DEFAULTS) -> DataFrame:
    """Per due experiment and metric, the smallest effect the data can detect, and how much more data a target lift needs."""
    return T.detectable_effects(experiment_batch(spark, base_dir, domain, settings), target_lift, settings.alpha)


def experiment_findings(spark, base_dir, domain: str = DEFAULT_DOMAIN, rate: float = 0.05, settings: Settings = S.DEFAULTS) -> DataFrame:
    """Which effects of a domain's batch run still count once the number of tests is taken into account."""
    return T.findings(experiment_batch(spark, base_dir, domain, settings), rate)
