"""Scopes compiled into predicates and a broadcastable scope table.

A scope is (experiment, client, segment). Segment predicates are SQL text stored in
the experiment catalog, so they are code, not data: the catalog-sized scope list is
collected once, each distinct predicate text is analysed, and the jobs get one
``CASE`` over predicate ids. Rights classes become digit masks carried as columns, so
they need no code at all. Only the scope list reaches the Spark driver; it grows with the
experiment catalog, not with the logs. An option that Spark cannot run rejects its own scope
and no other.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow import settings as S
from cohortflow.functions.columns import rights_class_digits
from cohortflow.operators.experiments import experiment_scopes, resolved_windows
from cohortflow.plans.predicates import lenient_casts, predicate_faults, selected_table
from cohortflow.settings import Settings

PREDICATE_OPTIONS = ("uwf", "uhf", "swf", "shf")
RIGHTS_OPTIONS = tuple(f"{p}_rights" for p in S.RIGHTS_PRODUCTS)

SCOPE_SCHEMA = T.StructType([
    T.StructField("scope_id", T.IntegerType()),
    T.StructField("exp_id", T.LongType()),
    T.StructField("client", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("start_event", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
    T.StructField("sub_start", T.DateType()),
    T.StructField("sub_end", T.DateType()),
    T.StructField("variant_id", T.IntegerType()),
    *[T.StructField(f"{o}_id", T.IntegerType()) for o in PREDICATE_OPTIONS],
    *[T.StructField(f"{p}_mask", T.StringType()) for p in S.RIGHTS_PRODUCTS],
])


@dataclass
class Scope:
    exp_id: int
    client: str
    segment: str
    start_event: str | None
    window_start: int | None
    window_end: int | None
    sub_start: _dt.date | None
    sub_end: _dt.date | None
    options: dict = field(default_factory=dict)


@dataclass
class ScopePlan:
    """Compiled scopes: a small table plus ``CASE`` expressions for the segment predicates."""

    scopes: list[Scope]
    predicates: dict[str, list[str]]
    ids: list[dict]
    rejects: list[tuple[int, str, str, str, str]]  # exp_id, client, segment, option, reason
    variants: list[tuple]

    # ---- construction -------------------------------------------------
    @classmethod
    def compile(cls, scopes: list[Scope], lookback_days: int = 15) -> "ScopePlan":
        texts = [(selected_table(o, sc.client), sc.options[o]) for sc in scopes for o in PREDICATE_OPTIONS
                 if sc.options.get(o) is not None]
        faults = predicate_faults(SparkSession.active(), texts) if texts else {}
        predicates: dict[str, list[str]] = {o: [] for o in PREDICATE_OPTIONS}
        ids, kept, rejects, variants = [], [], [], {}
        for sc in scopes:
            row = {}
            bad = {o: faults[key] for o in PREDICATE_OPTIONS
                   if (key := (selected_table(o, sc.client), sc.options.get(o))) in faults}
            for p, o in zip(S.RIGHTS_PRODUCTS, RIGHTS_OPTIONS):
                try:
                    row[f"{p}_mask"] = rights_class_digits(sc.options.get(o))
                except ValueError as exc:
                    bad[o] = str(exc)
            if bad:
                rejects += [(sc.exp_id, sc.client, sc.segment, o, fault) for o, fault in bad.items()]
                continue
            for o in PREDICATE_OPTIONS:
                text = sc.options.get(o)
                if text is not None and text not in predicates[o]:
                    predicates[o].append(text)
                row[f"{o}_id"] = None if text is None else predicates[o].index(text)
            lower = sc.sub_start - _dt.timedelta(days=lookback_days) if sc.sub_start else None
            vkey = (lower, sc.sub_end, row["swf_id"], row["shf_id"])
            row["variant_id"] = variants.setdefault(vkey, len(variants))
            ids.append(row)
            kept.append(sc)
        vlist = sorted(((v, *k) for k, v in variants.items()), key=lambda t: t[0])
        return cls(kept, predicates, ids, rejects, vlist)

    # ---- views ----------------------------------------------------------
    def frame(self, spark: SparkSession) -> DataFrame:
        rows = []
        for i, (sc, ids) in enumerate(zip(self.scopes, self.ids)):
            rows.append((i, sc.exp_id, sc.client, sc.segment, sc.start_event, sc.window_start, sc.window_end,
                         sc.sub_start, sc.sub_end, ids["variant_id"],
                         *[ids[f"{o}_id"] for o in PREDICATE_OPTIONS],
                         *[ids[f"{p}_mask"] for p in S.RIGHTS_PRODUCTS]))
        return spark.createDataFrame(rows, SCOPE_SCHEMA)

    def variants_frame(self, spark: SparkSession) -> DataFrame:
        schema = "variant_id int, lower_date date, upper_date date, swf_id int, shf_id int"
        return spark.createDataFrame(self.variants, schema)

    def predicate(self, option: str, id_col: str | None = None) -> Column:
        """``CASE`` over the distinct texts of ``option``; absent is true and null fails."""
        texts = self.predicates[option]
        key = F.col(id_col or f"{option}_id")
        expr = F.when(key.isNull(), F.lit(True))
        for i, text in enumerate(texts):
            expr = expr.when(key == i, F.coalesce(F.expr(text).cast("boolean"), F.lit(False)))
        return expr.otherwise(F.lit(False)) if texts else F.lit(True)

    def event_date_range(self) -> tuple[_dt.date, _dt.date] | None:
        starts = [sc.window_start for sc in self.scopes if sc.window_start is not None]
        ends = [sc.window_end for sc in self.scopes if sc.window_end is not None]
        if not starts:
            return None
        return (_dt.datetime.fromtimestamp(min(starts), S.UTC).date(),
                _dt.datetime.fromtimestamp(max(ends), S.UTC).date())

    def billing_lower_date(self) -> _dt.date | None:
        lows = [v[1] for v in self.variants if v[1] is not None]
        return min(lows) if lows else None

    def clients(self) -> list[str]:
        return sorted({sc.client for sc in self.scopes})

    def start_events(self) -> list[str]:
        return sorted({sc.start_event for sc in self.scopes if sc.start_event is not None})


def _epoch_date(seconds: int | None) -> _dt.date | None:
    return None if seconds is None else _dt.datetime.fromtimestamp(seconds, S.UTC).date()


def _subscription_dates(date_start: int, date_end: int, settings: Settings):
    start = _epoch_date(date_start)
    end = _epoch_date(date_end) if date_end > date_start else settings.as_of_date
    return start, end


def scopes_for_experiment(experiments: DataFrame, experiment_windows: DataFrame, exp_id: int,
                          clients: list[str], settings: Settings = S.DEFAULTS,
                          segment: str = S.DEFAULT_SEGMENT, options: dict | None = None) -> list[Scope]:
    """Scopes of one experiment for the given clients, with one segment (everyone by default)."""
    exp = (experiments.where((F.col("id") == exp_id) & (F.col("product") == settings.product))
           .select("experiment_event_start", "date_start", "date_end").limit(1).collect())
    if not exp:
        return []
    win = resolved_windows(experiment_windows.where(F.col("id") == exp_id), settings).collect()
    ws, we = (win[0]["window_start"], win[0]["window_end"]) if win else (None, None)
    sub_start, sub_end = _subscription_dates(exp[0]["date_start"], exp[0]["date_end"], settings)
    return [Scope(exp_id, c, segment, exp[0]["experiment_event_start"], ws, we, sub_start, sub_end,
                  dict(options or {})) for c in clients]


def scopes_from_catalog(experiments: DataFrame, experiment_windows: DataFrame,
                        settings: Settings = S.DEFAULTS, exp_ids: list[int] | None = None,
                        clients: list[str] | None = None) -> list[Scope]:
    """Every valid (experiment, client, segment) scope of the catalog, optionally narrowed."""
    df = experiment_scopes(experiments, experiment_windows, settings, with_details=True)
    if exp_ids is not None:
        df = df.where(F.col("exp_id").isin(*exp_ids))
    if clients is not None:
        df = df.where(F.col("client").isin(*clients))
    dates = experiments.where(F.col("product") == settings.product).select(
        F.col("id").alias("exp_id"), "date_start", "date_end")
    rows = df.join(dates, "exp_id").collect()
    out = []
    for r in rows:
        sub_start, sub_end = _subscription_dates(r["date_start"], r["date_end"], settings)
        out.append(Scope(r["exp_id"], r["client"], r["segment"], r["experiment_event_start"],
                         r["window_start"], r["window_end"], sub_start, sub_end,
                         dict(r["options"] or {})))
    out.sort(key=lambda s: (s.exp_id, s.client, s.segment))
    return out
