"""Densified daily tables, running totals and pooled running variances.

The daily tables are small (dates x variations per scope); every window here is
partitioned by scope and variation and ordered by date, so no window is unpartitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.operators.measures import VARIANCE_MEASURES

# Count and sum columns each variance is pooled with: (variance, n, sum).
POOLED_VARIANCES = (
    ("arpu_var", "members", "revenue"),
    ("lifetime_arpu_var", "members", "lifetime_revenue"),
    ("arppu_var", "buyer_cnt", "revenue"),
    ("subscriptions_per_user_var", "members", "subscriptions_cnt"),
)


def densify_daily(daily: DataFrame, measures: list[str], scope: list[str] | None = None) -> DataFrame:
    """Every date from first to last times every variation seen, per scope; gaps and NaNs become 0."""
    keyless = not scope
    if keyless:
        daily, scope = daily.withColumn("_k", F.lit(0)), ["_k"]
    dates = (daily.groupBy(*scope).agg(F.min("dt").alias("d0"), F.max("dt").alias("d1"))
             .select(*scope, F.explode(F.sequence("d0", "d1")).alias("dt")))
    variations = daily.select(*scope, "variation").distinct()
    grid = dates.join(variations, scope, "inner")
    out = grid.join(daily, [*scope, "dt", "variation"], "left")
    types = dict(daily.dtypes)
    cols = []
    for m in measures:
        v = F.col(m)
        if types[m] in ("double", "float"):
            v = F.when(F.isnan(v), F.lit(0.0)).otherwise(v)
        cols.append(F.coalesce(v, F.lit(0).cast(types[m])).alias(m))
    out = out.select(*scope, "dt", "variation", *cols)
    return out.drop("_k") if keyless else out


def _window(scope: list[str]):
    return (Window.partitionBy(*scope, "variation").orderBy("dt")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def cumulative_totals(dense: DataFrame, measures: list[str], scope: list[str] | None = None) -> DataFrame:
    """Running sum per variation of each measure through each date."""
    w = _window(scope or [])
    return dense.select(*(scope or []), "dt", "variation",
                        *[F.sum(m).over(w).cast(dict(dense.dtypes)[m]).alias(m) for m in measures])


def pooled_running_variance(n, s, v, w) -> F.Column:
    """Running pooled sample variance from each day's count ``n``, sum ``s`` and variance ``v``.

    With N, S the running totals and Q the running total of (n - 1) v + s^2 / n over days
    with n > 0, the variance through a day is (Q - S^2 / N) / (N - 1), and 0 when N <= 1.
    This is the pairwise merge of Chan, Golub and LeVeque in closed form.
    """
    nd = n.cast("double")
    q_day = F.when(nd > 0, (nd - 1) * F.coalesce(v, F.lit(0.0)) + s * s / nd).otherwise(F.lit(0.0))
    big_n = F.sum(nd).over(w)
    big_s = F.sum(s.cast("double")).over(w)
    big_q = F.sum(q_day).over(w)
    return F.when(big_n <= 1, F.lit(0.0)).otherwise((big_q - big_s * big_s / big_n) / (big_n - 1))


def cumulative_table(dense: DataFrame, measures: list[str], scope: list[str] | None = None) -> DataFrame:
    """Running totals of the non-variance measures and pooled running variances of the four others."""
    scope = scope or []
    w = _window(scope)
    types = dict(dense.dtypes)
    cols = []
    pooled = {v: (n, s) for v, n, s in POOLED_VARIANCES}
    for m in measures:
        if m in VARIANCE_MEASURES:
            n, s = pooled[m]
            cols.append(pooled_running_variance(F.col(n), F.col(s), F.col(m), w).alias(m))
        else:
            cols.append(F.sum(m).over(w).cast(types[m]).alias(m))
    return dense.select(*scope, "dt", "variation", *cols)


def cumulative_variance(daily_nsv: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Running n, sum and pooled variance from daily (n, s, v) columns."""
    w = _window(scope or [])
    return daily_nsv.select(
        *(scope or []), "dt", "variation",
        F.sum("n").over(w).cast("long").alias("n_cum"),
        F.sum(F.col("s").cast("double")).over(w).alias("sum_cum"),
        pooled_running_variance(F.col("n"), F.col("s"), F.col("v"), w).alias("var_cum"))


def to_long(wide: DataFrame, measures: list[str], id_cols: list[str]) -> DataFrame:
    """Melt measure columns into (metric, value) rows, values as double."""
    return wide.select(*id_cols, *[F.col(m).cast("double").alias(m) for m in measures]) \
        .unpivot(id_cols, measures, "metric", "value")
