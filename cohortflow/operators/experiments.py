"""Experiment catalog: descriptions, due lists, windows and (experiment, client, segment) scopes.

The catalog is a small dimension table; these operators stay DataFrames and are
joined by broadcast into the event jobs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.functions.config import client_tokens, project_link, segments_map
from cohortflow.settings import Settings


def experiment_info(experiments: DataFrame, settings: Settings = S.DEFAULTS) -> DataFrame:
    """One row per experiment of the product: parsed clients, start-event validity, open window."""
    start_event = F.col("experiment_event_start")
    return (experiments.where(F.col("product") == settings.product)
            .select(
                "id", "date_start", "date_end", "variations", "experiment_event_start",
                client_tokens(F.col("clients")).alias("clients_list"),
                (start_event.isNotNull() & ~start_event.isin(*S.INVALID_START_EVENTS)).alias("is_valid"),
                (~(F.col("date_end") > F.col("date_start"))).alias("is_open"),
            ))


def as_edited(experiments: DataFrame, edits: DataFrame, settings: Settings = S.DEFAULTS) -> DataFrame:
    """The catalogue at ``as_of``: each experiment with its latest edited configuration, even a null one.

    Of edits in the same second the greatest edit id counts. Experiments without an edit keep theirs.
    """
    latest = (edits.where(F.col("edited_at") <= F.timestamp_seconds(F.lit(settings.as_of_epoch)))
              .groupBy(F.col("exp_id").alias("id")).agg(F.max(F.struct("edited_at", "edit_id", "configuration")).alias("edit")))
    text = F.when(F.col("edit").isNull(), F.col("configuration")).otherwise(F.col("edit.configuration"))
    return experiments.join(latest, "id", "left").withColumn("configuration", text).select(*experiments.columns)


def domain_of(name_col) -> F.Column:
    """Analysis domain whose '[domain]' prefix starts the name (exact case), else null."""
    expr = None
    for d in S.DOMAINS:
        cond = name_col.startswith(f"[{d}]")
        expr = F.when(cond, F.lit(d)) if expr is None else expr.when(cond, F.lit(d))
    return expr


def active_experiments(experiments: DataFrame, settings: Settings = S.DEFAULTS,
                       domain: str | None = None) -> DataFrame:
    """Ids per analysis domain that are due for a metrics run (running, or ended within 30 days)."""
    cutoff_day = settings.as_of_date - _dt.timedelta(days=settings.active_recent_days)
    cutoff = int(_dt.datetime(cutoff_day.year, cutoff_day.month, cutoff_day.day, tzinfo=S.UTC).timestamp())
    out = (experiments
           .where((F.col("product") == settings.product) & (F.col("archive") == 0)
                  & ((F.col("status") == 1) | (F.col("date_end") >= F.lit(cutoff))))
           .where(~F.col("id").isin(*settings.deny_list) if settings.deny_list else F.lit(True))
           .select(domain_of(F.col("name")).alias("domain"), "id")
           .where(F.col("domain").isNotNull()))
    if domain is not None:
        out = out.where(F.col("domain") == domain)
    return out.distinct()


def resolved_windows(experiment_windows: DataFrame, settings: Settings = S.DEFAULTS) -> DataFrame:
    """One window per experiment id: the earliest start with its end; open ends run to ``as_of``.

    Columns: exp_id, window_start, window_end (epoch seconds, both inclusive).
    """
    first = (experiment_windows.where(F.col("product") == settings.product)
             .groupBy(F.col("id").alias("exp_id"))
             .agg(F.min(F.struct("date_start", "date_end")).alias("w")))
    return first.select(
        "exp_id",
        F.col("w.date_start").alias("window_start"),
        F.when(F.col("w.date_end") > F.col("w.date_start"), F.col("w.date_end"))
         .otherwise(F.lit(settings.as_of_epoch)).alias("window_end"),
    )


def unusable_experiments(experiments: DataFrame, experiment_windows: DataFrame, settings: Settings = S.DEFAULTS) -> DataFrame:
    """Experiments of the product that cannot be analysed, with the first reason that applies."""
    has_window = (experiment_windows.where(F.col("product") == settings.product)
                  .select("id").distinct().withColumn("has_window", F.lit(True)))
    reason = (F.when(~F.coalesce(F.col("is_valid"), F.lit(False)), F.lit("invalid_start_event"))
              .when(F.col("has_window").isNull(), F.lit("no_window")))
    return (experiment_info(experiments, settings).join(has_window, "id", "left")
            .select("id", reason.alias("reason")).where(F.col("reason").isNotNull()))


def experiment_rejects(experiments: DataFrame, experiment_windows: DataFrame,
                       settings: Settings = S.DEFAULTS, domain: str | None = None) -> DataFrame:
    """Due experiments a batch must skip, with the first reason that applies."""
    due = active_experiments(experiments, settings, domain)
    return due.join(unusable_experiments(experiments, experiment_windows, settings), "id").select("domain", "id", "reason")


def config_project_link(experiments: DataFrame) -> DataFrame:
    """Project link of each experiment, read from its free-text configuration."""
    return experiments.select("id", project_link(F.col("configuration")).alias("project"))


def config_segments(experiments: DataFrame) -> DataFrame:
    """One row per (experiment, segment) with the segment's options."""
    return (experiments
            .select("id", F.explode(segments_map(F.col("configuration"))).alias("segment", "options")))


def experiment_scopes(experiments: DataFrame, experiment_windows: DataFrame,
                      settings: Settings = S.DEFAULTS, with_details: bool = False) -> DataFrame:
    """Valid experiments expanded into (experiment, client, segment) scopes with their windows.

    With ``with_details`` the rows also carry the start event and the segment options the
    event jobs need.
    """
    info = experiment_info(experiments, settings).where("is_valid")
    segments = config_segments(experiments.where(F.col("product") == settings.product))
    scopes = (info.select(F.col("id").alias("exp_id"), "experiment_event_start",
                          F.explode(F.array_distinct("clients_list")).alias("client"))
              .join(segments.withColumnRenamed("id", "exp_id"), "exp_id"))
    windows = resolved_windows(experiment_windows, settings)
    scopes = scopes.join(windows, "exp_id", "left")
    if with_details:
        return scopes
    return scopes.select("exp_id", "client", "segment",
                         F.timestamp_seconds("window_start").alias("window_start"),
                         F.timestamp_seconds("window_end").alias("window_end"))
