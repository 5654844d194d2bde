"""Metric catalog, pairing with control and the two-sided z-test.

Ratio metrics are evaluated per row with ``inline(array(struct(...)))`` and the test
statistics are column arithmetic; the normal tail comes from the JVM's complementary
error function and the normal quantile of a constant level is computed once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow import settings as S
from cohortflow.functions.columns import finite, normal_quantile, normal_sf_two_sided


@dataclass(frozen=True)
class Metric:
    name: str
    numerator: str
    denominator: str
    percentage: bool
    variance: str | None = None          # a variance column; None means Bernoulli p(1 - p)
    clients: tuple[str, ...] = S.ALL_CLIENTS
    description: str = ""

    @property
    def distribution(self) -> str:
        return "bernoulli" if self.variance is None else ""


# The metric catalog: ratio, percentage display, variance model and the clients it applies to.
CATALOG: tuple[Metric, ...] = (
    Metric("subscriber conversion", "subscriber_cnt", "members", True, description="members who subscribed"),
    Metric("trial share", "access_trial_cnt", "access_cnt", True, description="share of trials among subscriptions"),
    Metric("buyer conversion", "buyer_cnt", "members", True, description="members who paid"),
    Metric("trial to charge", "charged_trial_cnt", "access_trial_cnt", True, description="trials charged"),
    Metric("trial to any charge", "any_charged_trial_cnt", "access_trial_cnt", True,
           description="trials charged or bought through an instant offer"),
    Metric("active trial to charge", "active_charged_trial_cnt", "active_trial_cnt", True,
           description="trials running at the start that were charged"),
    Metric("pending trial share", "pending_trial_cnt", "access_trial_cnt", True,
           description="trials still waiting for their first charge"),
    Metric("14-day churn", "cancel_14d_cnt", "charge_cnt", True, description="charges cancelled within 14 days"),
    Metric("14-day refunds", "refund_14d_cnt", "charge_cnt", True, description="charges refunded within 14 days"),
    Metric("pending 14-day charges", "pending_14d_charge_cnt", "charge_cnt", True,
           description="charges younger than 14 days"),
    Metric("ARPPU", "revenue", "buyer_cnt", False, "arppu_var", description="average revenue per paying user"),
    Metric("ARPU", "revenue", "members", False, "arpu_var", description="average revenue per user"),
    Metric("average order value", "revenue", "charge_cnt", False, "arppu_var", description="revenue per charge"),
    Metric("install rate", "install_cnt", "members", True, clients=(S.WEB_CLIENT,),
           description="web members who installed the app"),
    Metric("subscriptions per user", "subscriptions_cnt", "members", False, "subscriptions_per_user_var",
           description="recurring subscriptions per member"),
)


#: Metric definitions as a table. Without clients a metric applies to all of them.
DEFINITIONS = ("metric string, numerator string, denominator string, variance string, distribution string, "
               "percentage boolean, clients array<string>")


def compile_metrics(definitions: DataFrame, measures: Iterable[str]) -> tuple[list[Metric], list[tuple[str, str]]]:
    """The metrics that a table of definitions states, and (name, reason) of those that cannot be evaluated.

    A metric needs measures that exist, and either a variance measure, which takes precedence, or
    the distribution 'bernoulli'. Of definitions that share a name only the first is used. The
    table is a user's catalogue, so it is small.
    """
    have, metrics, unusable = set(measures), {}, []
    for d in definitions.collect():
        variance = d["variance"] or None
        needed = [d["numerator"], d["denominator"], *([variance] if variance else [])]
        unknown = [str(m) for m in needed if m not in have]
        if not d["metric"]:
            reason = "it has no name"
        elif d["metric"] in metrics:
            reason = "another metric has this name"
        elif unknown:
            reason = f"there is no measure {', '.join(unknown)}"
        elif variance is None and d["distribution"] != "bernoulli":
            reason = "it has neither a variance measure nor the distribution 'bernoulli'"
        else:
            clients = S.ALL_CLIENTS if d["clients"] is None else tuple(d["clients"])
            metrics[d["metric"]] = Metric(d["metric"], d["numerator"], d["denominator"], bool(d["percentage"]), variance, clients)
            continue
        unusable.append((d["metric"], reason))
    return list(metrics.values()), unusable


def latest_tests(results: DataFrame) -> DataFrame:
    """The row of the latest date of each scope, metric and test variation."""
    keys = ["exp_id", "client", "segment", "metric", "test_variation"]
    rest = F.struct("dt", "mean_0", "lift", "ci_low", "ci_high", "pvalue")
    return results.groupBy(*keys).agg(F.max(rest).alias("last")).select(*keys, "last.*")


def detectable_effects(results: DataFrame, target_lift: float = 5.0, alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Per test, the smallest true effect that the data so far find with the given power, and how much more a target lift needs.

    ``mde`` is in the unit of the means and ``mde_lift`` in percent of the control. ``data_factor``
    times the present number of people detect ``target_lift`` percent. All are null without an interval.
    """
    z = normal_quantile(1 - alpha / 2)
    se = (F.col("ci_high") - F.col("ci_low")) / (2 * z)
    mde_lift = F.when(F.col("mean_0") != 0, 100 * F.col("mde") / F.abs("mean_0"))
    return (latest_tests(results).withColumn("mde", (z + normal_quantile(power)) * se).withColumn("mde_lift", mde_lift)
            .select("exp_id", "client", "segment", "metric", "test_variation", "dt", "lift", "mde", "mde_lift",
                    F.pow(F.col("mde_lift") / target_lift, 2).alias("data_factor")))


def findings(results: DataFrame, rate: float = 0.05) -> DataFrame:
    """Per test, the q-value of Benjamini and Hochberg over all tests, and whether it is within the false discovery ``rate``."""
    tests = latest_tests(results).select("exp_id", "client", "segment", "metric", "test_variation", "dt", "lift", "pvalue")
    # One row per distinct p-value of the catalogue's tests, so one task can put them in order.
    each = tests.where("pvalue is not null").groupBy("pvalue").agg(F.count(F.lit(1)).alias("n"))
    up = Window.partitionBy(F.lit(0)).orderBy("pvalue")
    ranked = each.withColumn("rank", F.sum("n").over(up)).withColumn("m", F.sum("n").over(Window.partitionBy(F.lit(0))))
    down = Window.partitionBy(F.lit(0)).orderBy(F.desc("pvalue"))
    qvalues = ranked.select("pvalue", F.min(F.col("pvalue") * F.col("m") / F.col("rank")).over(down).alias("qvalue"))
    return tests.join(qvalues, "pvalue", "left").select(
        *tests.columns, "qvalue", F.coalesce(F.col("qvalue") <= rate, F.lit(False)).alias("finding"))


def applicable(catalog, columns, client: str | None) -> list[Metric]:
    have = set(columns)
    out = []
    for m in catalog:
        if client is not None and client not in m.clients:
            continue
        need = {m.numerator, m.denominator} | ({m.variance} if m.variance else set())
        if need <= have:
            out.append(m)
    return out


def ratio_metrics(cumulative: DataFrame, client: str | None = None, catalog=CATALOG,
                  keys: list[str] | None = None) -> DataFrame:
    """Mean, variance and n per (keys, dt, variation, metric) whose denominator is positive.

    With ``client`` None, the client of each row (a ``client`` column) decides which
    metrics apply.
    """
    keys = keys or []
    metrics = applicable(catalog, cumulative.columns, client)
    if not metrics:
        none = [F.lit(None).cast(kind).alias(c) for c, kind in
                (("metric", "string"), ("mean", "double"), ("variance", "double"), ("n", "double"))]
        return cumulative.select(*keys, "dt", "variation", *none).limit(0)
    entries = []
    for m in metrics:
        num, den = F.col(m.numerator).cast("double"), F.col(m.denominator).cast("double")
        mean = F.when(den > 0, num / den)
        var = (mean * (1 - mean)) if m.variance is None else F.coalesce(F.col(m.variance).cast("double"),
                                                                          F.lit(0.0))
        ok = F.lit(True) if client is not None else F.col("client").isin(*m.clients)
        entries.append(F.when(ok, F.struct(F.lit(m.name).alias("metric"), mean.alias("mean"),
                                           var.alias("variance"), den.alias("n"))))
    return (cumulative.select(*keys, "dt", "variation", F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull())))
            .where(F.col("n") > 0))


def pair_with_control(ratios: DataFrame, control: int = 1, keys: list[str] | None = None) -> DataFrame:
    """Each non-control variation beside the control on the same date and metric."""
    keys = keys or []
    j = [*keys, "dt", "metric"]
    ctl = ratios.where(F.col("variation") == control).select(
        *j, F.col("mean").alias("mean_0"), F.col("variance").alias("var_0"), F.col("n").alias("n_0"))
    test = ratios.where(F.col("variation") != control).select(
        *j, F.col("variation").alias("test_variation"), F.col("mean").alias("mean_1"),
        F.col("variance").alias("var_1"), F.col("n").alias("n_1"))
    return ctl.join(test, j).select(*j, F.lit(control).alias("control_variation"), "test_variation",
                                    "mean_0", "var_0", "n_0", "mean_1", "var_1", "n_1")


def _usable(*cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def z_test(pairs: DataFrame, alpha: float = 0.05, keys: list[str] | None = None) -> DataFrame:
    """Two-sided unpooled z-test of mean_1 - mean_0 with p-value and confidence interval."""
    keys = keys or []
    z = normal_quantile(1 - alpha / 2)
    diff = F.col("mean_1") - F.col("mean_0")
    root = F.try_divide(F.col("var_0"), F.col("n_0")) + F.try_divide(F.col("var_1"), F.col("n_1"))
    se = F.when(finite(root) & (root > 0), F.sqrt(root))
    ok = _usable("mean_0", "mean_1", "n_0", "n_1")
    return pairs.select(
        *keys, "dt", "metric", "test_variation", diff.alias("mean_diff"), se.alias("se"),
        F.when(~ok, F.lit(1.0)).otherwise(normal_sf_two_sided(F.try_divide(diff, se))).alias("pvalue"),
        F.when(~ok, F.lit(0.0)).otherwise(diff - F.lit(z) * se).alias("ci_low"),
        F.when(~ok, F.lit(0.0)).otherwise(diff + F.lit(z) * se).alias("ci_high"),
    )


def pvalue_against_control(mean: str, variance: Column, n: str, scope: list[str], control: int = 1) -> Column:
    """P-value of the z-test of each variation's mean against the control's, for tables of one row per scope and variation.

    Null for the control, without it, and where the total variance is not positive.
    """
    of_control = lambda c: F.max(F.when(F.col("variation") == control, c)).over(Window.partitionBy(*scope))
    root = F.try_divide(of_control(variance), of_control(F.col(n))) + F.try_divide(variance, F.col(n))
    se = F.when(finite(root) & (root > 0), F.sqrt(root))
    return F.when(F.col("variation") != control, normal_sf_two_sided(F.try_divide(F.col(mean) - of_control(F.col(mean)), se)))


def effect_size(pairs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Cohen's d of each test variation against control."""
    keys = keys or []
    arg = F.try_divide(F.col("var_0") * F.col("n_0") + F.col("var_1") * F.col("n_1"),
                       F.col("n_0") + F.col("n_1") - 2)
    sd = F.when(finite(arg) & (arg >= 0), F.sqrt(arg))
    d = F.when(~_usable("mean_0", "mean_1", "n_0", "n_1"), F.lit(0.0)) \
        .when(sd.isNotNull() & finite(sd) & (sd != 0), F.try_divide(F.abs(F.col("mean_1") - F.col("mean_0")), sd))
    return pairs.select(*keys, "dt", "metric", "test_variation", d.alias("cohen_d"))


def z_test_from_pvalue(pairs: DataFrame, p: float = 0.05, alpha: float = 0.05,
                       keys: list[str] | None = None) -> DataFrame:
    """Standard error, or mean difference, that would give the target p-value."""
    keys = keys or []
    q = normal_quantile(1 - p / 2)
    z = normal_quantile(1 - alpha / 2)
    diff = F.col("mean_1") - F.col("mean_0")
    root = F.try_divide(F.col("var_0"), F.col("n_0")) + F.try_divide(F.col("var_1"), F.col("n_1"))
    se = F.sqrt(root)
    ok = _usable("mean_0", "mean_1", "n_0", "n_1") & finite(root) & (root > 0)
    implied_se = F.try_divide(F.abs(diff), F.lit(q))
    implied_diff = F.when(F.col("mean_0") > F.col("mean_1"), -(se * q)).otherwise(se * q)
    return pairs.select(
        *keys, "dt", "metric", "test_variation",
        F.when(ok, implied_se).alias("implied_se"),
        F.when(ok, implied_diff).alias("implied_diff"),
        F.when(ok, diff - F.lit(z) * implied_se).alias("ci_low"),
        F.when(ok, diff + F.lit(z) * implied_se).alias("ci_high"),
    )


RESULT_COLUMNS = ["dt", "metric", "variation_pair", "control_variation", "test_variation", "mean_0", "mean_1",
                  "mean_diff", "lift", "ci_low", "ci_high", "pvalue", "numerator", "denominator", "variance",
                  "distribution", "percentage"]


def significance_table(cumulative: DataFrame, client: str | None = None, control: int = 1, alpha: float = 0.05,
                       catalog=CATALOG, keys: list[str] | None = None) -> DataFrame:
    """One row per date, metric and test variation: means, difference, lift, interval and p-value.

    Percentage metrics show means, difference and interval times 100; lift is the percent
    change against control (0 when the control mean is 0) and the p-value is unscaled.
    """
    keys = keys or []
    pairs = pair_with_control(ratio_metrics(cumulative, client, catalog, keys), control, keys)
    defs = F.broadcast(pairs.sparkSession.createDataFrame(
        [(m.name, m.numerator, m.denominator, m.variance or "", m.distribution, str(m.percentage), m.percentage)
         for m in catalog],
        "metric string, numerator string, denominator string, variance string, distribution string, "
        "percentage string, _pct boolean"))
    z = normal_quantile(1 - alpha / 2)
    diff = F.col("mean_1") - F.col("mean_0")
    root = F.try_divide(F.col("var_0"), F.col("n_0")) + F.try_divide(F.col("var_1"), F.col("n_1"))
    se = F.when(finite(root) & (root > 0), F.sqrt(root))
    ok = _usable("mean_0", "mean_1", "n_0", "n_1")
    k = F.when(F.col("_pct"), F.lit(100.0)).otherwise(F.lit(1.0))
    return pairs.join(defs, "metric").select(
        *keys, "dt", "metric",
        F.format_string("%d vs %d", F.col("control_variation"), F.col("test_variation")).alias("variation_pair"),
        F.col("control_variation").cast("int").alias("control_variation"),
        F.col("test_variation").cast("int").alias("test_variation"),
        (F.col("mean_0") * k).alias("mean_0"), (F.col("mean_1") * k).alias("mean_1"), (diff * k).alias("mean_diff"),
        F.when(F.col("mean_0") != 0, F.try_divide(diff, F.col("mean_0")) * 100).otherwise(F.lit(0.0)).alias("lift"),
        (F.when(~ok, F.lit(0.0)).otherwise(diff - F.lit(z) * se) * k).alias("ci_low"),
        (F.when(~ok, F.lit(0.0)).otherwise(diff + F.lit(z) * se) * k).alias("ci_high"),
        F.when(~ok, F.lit(1.0)).otherwise(normal_sf_two_sided(F.try_divide(diff, se))).alias("pvalue"),
        "numerator", "denominator", "variance", "distribution", "percentage")


def chi_square_sf(stat, df) -> "F.Column":
    """Upper tail of a chi-square distribution: Q(df / 2, stat / 2), the JVM's regularized gamma."""
    q = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
                        (df / 2.0).cast("double"), (stat / 2.0).cast("double"))
    return F.when(stat.isNotNull() & (df > 0), q.cast("double"))


def sample_ratio_check(enrolments: DataFrame, variations: DataFrame, alpha: float = 0.001) -> DataFrame:
    """Whether each scope's enrolments split evenly over its configured variations.

    ``variations`` holds (exp_id, variations). Variations without enrolments count as 0;
    the chi-square test of equal shares flags a mismatch below ``alpha``.
    """
    scope = ["exp_id", "client", "segment"]
    counts = enrolments.groupBy(*scope, "variation").agg(F.count(F.lit(1)).alias("n"))
    scopes = enrolments.select(*scope).distinct().join(F.broadcast(variations), "exp_id")
    grid = scopes.select(*scope, "variations", F.explode(F.sequence(F.lit(1), F.greatest("variations", F.lit(1))))
                         .alias("variation"))
    full = grid.join(counts, [*scope, "variation"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    per = full.groupBy(*scope, "variations").agg(
        F.sum("n").alias("members"), F.min("n").alias("_min"), F.max("n").alias("_max"),
        F.collect_list("n").alias("_ns"))
    members = F.col("members").cast("double")
    expected = members / F.col("variations")
    chi2 = F.aggregate("_ns", F.lit(0.0), lambda acc, n: acc + F.pow(n - expected, 2) / expected)
    p = chi_square_sf(chi2, F.col("variations") - 1)
    return per.select(
        *scope, "variations", F.col("members").cast("long").alias("members"),
        F.try_divide(F.col("_min"), members).alias("min_share"), F.try_divide(F.col("_max"), members).alias("max_share"),
        chi2.alias("chi2"), p.alias("pvalue"), F.coalesce(p < alpha, F.lit(False)).alias("mismatch"))
