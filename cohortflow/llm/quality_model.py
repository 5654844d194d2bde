"""Score documents for quality with a sparse ensemble of rules."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import stored
from cohortflow.llm.text_statistics import features

TREES, DEPTH, SEED = 12, 3, 7
#: Weight of the lasso penalty.
PENALTY = 0.002

Rule = tuple[tuple[str, bool, float], ...]


def tree_paths(node, names: list[str], path: Rule = ()) -> set[Rule]:
    """The conditions on the way to every node below the root of a tree."""
    if not node.subtreeDepth():
        return {path} - {()}
    split = node.split()
    feature, value = names[split.featureIndex()], split.threshold()
    below = tree_paths(node.leftChild(), names, (*path, (feature, False, value))) | tree_paths(node.rightChild(), names, (*path, (feature, True, value)))
    return below | ({path} - {()})


def holds(rule: Rule) -> Column:
    values = features()
    return reduce(Column.__and__, [values[f] > x if above else values[f] <= x for f, above, x in rule])


def fit_rules(labelled: DataFrame, label: str = "quality") -> tuple[float, list[tuple[Rule, float]]]:
    """An intercept and weighted rules, from a table of text statistics and labels 0 and 1.

    A random forest finds the rules: each path from a root is a conjunction of thresholds. A
    logistic regression with a lasso penalty over all of them keeps a few. Rows with a null label
    are left out. With labels of one kind, or none, there are no rules and the intercept says so.
    """
    values = features()
    rows = stored(labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), *(v.alias(f) for f, v in values.items())), "labelled")
    good, bad = rows.agg(F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0)).first()
    if not good or not bad:
        return (4.0 if good else -4.0 if bad else 0.0), []
    names = list(values)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=SEED)
    trees = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows)).trees
    rules = sorted(set().union(*(tree_paths(t._call_java("rootNode"), names) for t in trees)))
    tests = [reduce(Column.__and__, [F.col(f) > x if above else F.col(f) <= x for f, above, x in rule]).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)]
    met = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(rows.select("label", *tests))
    fitted = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=60, standardization=False).fit(met.select("label", "features"))
    return fitted.intercept, [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients) if w]


def score(intercept: float, rules: list[tuple[Rule, float]]) -> Column:
    """Probability of label 1, from a row's text statistics."""
    total = reduce(Column.__add__, [F.when(holds(rule), w).otherwise(0.0) for rule, w in rules], F.lit(intercept))
    return 1 / (1 + F.exp(-total))
