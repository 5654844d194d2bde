"""Keep or reject documents by an ordered list of threshold rules, learned from labelled rows."""

from __future__ import annotations

from functools import reduce
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import stored
from cohortflow.llm.text_statistics import COUNTS, features

#: Values at which a feature is split, at most.
SPLITS = 40
#: Conditions in one rule and rules in the list, at most.
MOST_CONDITIONS, MOST_RULES = 4, 12
#: Share of rejected rows that a rule must get right, and how many rows it must reject, in rows that did not shape it.
PRECISION, SUPPORT = 0.97, 5


class Condition(NamedTuple):
    feature: str
    above: bool
    value: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.value if self.above else value <= self.value


def holds(rule: list[Condition]) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule])


def learn_rules(labelled: DataFrame, key: str = "doc_id", label: str = "quality") -> list[list[Condition]]:
    """Rules that reject rows with label 0, from a table of text statistics and labels.

    Sequential covering: a rule grows by the condition that gains most on two thirds of the rows,
    then loses last conditions as long as that helps on the other third, and the rows it rejects
    leave the table. The rows of a rule that fails on the other third leave it too, so that they
    don't hide other kinds of bad rows; after MOST_RULES failures in a row the list ends. Every step is one aggregate over all labelled rows; only
    counts for each feature and split come back. Rows with a null label are left out. Without
    labels of both kinds there are no rules.
    """
    table = labelled.where(F.col(label).isNotNull())
    bad = (F.col(label) == 0).cast("int")
    table = stored(table.select(F.pmod(F.xxhash64(key), F.lit(3)).alias("third"), bad.alias("bad"), *COUNTS), "labelled")

    rules: list[list[Condition]] = []
    rest, failed = table, 0
    while len(rules) < MOST_RULES and failed < MOST_RULES:
        rule = _grown(rest.where("third < 2"))
        if not rule:
            break
        heads = [rule[: i + 1] for i in range(len(rule))]
        each = [F.count_if(holds(h) & (F.col("bad") == b)) for h in heads for b in (1, 0)]
        bad, good, *counts = rest.where("third = 2").agg(F.count_if(F.col("bad") == 1), F.count_if(F.col("bad") == 0), *each).first()
        if bad < SUPPORT:  # no rule can pass any more
            break
        tested = list(zip(heads, counts[::2], counts[1::2]))
        passed = [x for x in tested if x[1] >= SUPPORT and x[1] >= PRECISION * (x[1] + x[2])]
        if passed:
            rule = max(passed, key=lambda x: (x[1] - x[2]) / (x[1] + x[2]))[0]
            rules.append(rule)
            failed = 0
        else:  # the conditions that describe these rows best, all of them if none does better than chance
            rule = max(reversed(tested), key=lambda x: max(0.0, _gain(x[1], x[2], bad, good)))[0]
            failed += 1
        rest = rest.where(~holds(rule))
    return rules


def _gain(p: int, n: int, bad: int, good: int) -> float:
    """Information gained on ``p`` bad rows by leaving ``n`` of the good ones beside them."""
    return p * (log2(p / (p + n)) - log2(bad / (bad + good))) if p else 0.0


def _grown(rows: DataFrame) -> list[Condition]:
    """The conjunction that adds, again and again, the condition with the highest information gain.

    Splits are quantiles of the rows that the conjunction holds for, so they get finer with each condition.
    """
    values, levels = features(), [i / SPLITS for i in range(1, SPLITS)]
    rule: list[Condition] = []
    while len(rule) < MOST_CONDITIONS:
        found = rows.agg(*(F.percentile_approx(v, levels, 10_000).alias(f) for f, v in values.items())).first()
        splits = {f: sorted(set(found[f] or [])) for f in values}
        if not any(splits.values()):
            return rule
        # of each feature, how many splits lie below the value
        place = lambda f: F.size(F.filter(F.array(*map(F.lit, splits[f])), lambda x: x < values[f]))
        places = F.array(*(F.struct(F.lit(f).alias("feature"), place(f).alias("place")) for f in values if splits[f]))
        each = rows.select("bad", F.inline(places))
        table: dict[str, dict[int, tuple[int, int]]] = {}
        for r in each.groupBy("feature", "place").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect():
            table.setdefault(r.feature, {})[r.place] = (r.bad, r.good)
        best, chosen = 0.0, None
        for feature, counts in table.items():
            bad, good = (sum(c[i] for c in counts.values()) for i in (0, 1))
            if not bad or not good:
                return rule
            low = [0, 0]
            for i, value in enumerate(splits[feature]):
                low = [a + b for a, b in zip(low, counts.get(i, (0, 0)))]
                for above, (p, n) in ((False, low), (True, (bad - low[0], good - low[1]))):
                    if (gain := _gain(p, n, bad, good)) > best:
                        best, chosen = gain, Condition(feature, above, value)
        if not chosen:
            return rule
        value = values[chosen.feature]  # move the limit to the middle of the gap in which it lies
        low, high = rows.agg(F.max(F.when(value <= chosen.value, value)), F.min(F.when(value > chosen.value, value))).first()
        rule.append(chosen._replace(value=(low + high) / 2))
        rows = rows.where(rule[-1].column())
    return rule


def verdict(rules: list[list[Condition]]) -> Column:
    """The number of the first rule, from 1, that rejects a row with text statistics; null if none does."""
    return reduce(lambda rest, rule: F.when(holds(rule[1]), rule[0]).otherwise(rest), reversed(list(enumerate(rules, 1))), F.lit(None).cast("int"))


def base_failed() -> Column:
    """Too short, or more than half repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(counted: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> DataFrame:
    """Adds ``base_failed``, ``rule`` (the learned rule that rejects the row, or null) and ``kept`` to rows with text statistics."""
    known = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label"))
    labelled = counted.where(~base_failed()).join(known, F.col(f"`{key}`") == F.col("_key"))
    rules = learn_rules(labelled, "_key", "_label")
    return counted.withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
