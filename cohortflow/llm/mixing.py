"""Mix sources of documents to target shares, in an order that changes over the training run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortflow.llm.common import without

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: For each weight, how fast its sources are taken in equal phases of the run: large ones early, rare ones late.
CURVES = ((1.5, 1.2, 0.8, 0.5), (1, 1, 1, 1), (0.5, 0.8, 1.2, 1.5))
#: Rows of a source that are summed in one group.
CELL_ROWS = 2000


def progress(share: Column, curve: Sequence[float]) -> Column:
    """When a source that follows ``curve`` has given this share of its words, from 0 to 1.

    The integral of the curve rises piece by piece; each piece that the share has passed adds its phase.
    """
    ends = [x / sum(curve) for x in accumulate(curve)]
    pieces = [F.least(F.greatest((share - (end - rate / sum(curve))) / (rate / sum(curve)), F.lit(0.0)), F.lit(1.0)) if rate else (share >= end).cast("double")
              for end, rate in zip(ends, curve)]
    return reduce(Column.__add__, pieces) / len(curve)


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Adds ``weight`` (its number in ``weights``) and ``target`` to a table of ``source`` and ``source_size``.

    All sizes are shared by weight. No target exceeds ``most`` times its source; the excess goes
    to the others by weight. So a target is level * weight or its limit, and the level is the
    largest that any choice of the first sources to reach their limit asks for.
    """
    number = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = sizes.withColumn("weight", number).withColumn("_weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("weight") + 1))
    rows = rows.withColumn("_limit", most * F.col("source_size").cast("double"))
    up_to = Window.orderBy(F.col("_limit") / F.col("_weight"), "source").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(every)
    rows = rows.withColumn("_free", F.sum("_weight").over(every) - F.sum("_weight").over(up_to))
    asked = F.when(F.col("_free") > 1e-9, (total - F.sum("_limit").over(up_to)) / F.col("_free"))
    rows = rows.withColumn("_asked", asked).withColumn("_all", total / F.sum("_weight").over(every))
    level = F.greatest(F.max("_asked").over(every), F.col("_all"))
    return rows.select("source", "source_size", "_rows", "weight", F.least("_limit", level * F.col("_weight")).alias("target"))


def mix_sources(docs: DataFrame, size: str = "size", source: str = "source", key: str = "doc_id", weights: Sequence[float] = WEIGHTS,
                curves: Sequence[Sequence[float]] = CURVES, most: int = 3) -> DataFrame:
    """How often and when a training run takes each document, as further columns of ``docs``.

    ``source_size`` and ``target`` are those of its source, ``taken`` the words the run takes from
    the document, and ``positions`` the progress of the run (0 to 1) at which it takes each copy.
    Existing columns of these names are replaced.

    Sources are weighed in the order of their names, null last, and have the curve of their
    weight. Documents of a source stand in a fixed pseudo-random order. The source gives them one
    after the other, and again from the start, until its target is reached to half a document.
    Documents without words are not taken. Rows with equal or null keys are documents of their own.
    """
    docs = without(docs, "source_size", "target", "taken", "positions", "_rows", "_weight", "_hash", "_cell", "_within", "_before", "_middle", "_source")
    named = docs.withColumn("_source", F.col(f"`{source}`").cast("string"))
    sizes = named.groupBy(F.col("_source").alias("source")).agg(F.sum(size).cast("bigint").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = source_targets(sizes, weights, most).select(F.col("source").alias("_name"), "source_size", "_rows", F.col("weight").alias("_weight"), "target")
    rows = named.join(targets, F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")

    rows = rows.withColumn("_hash", F.xxhash64(f"`{key}`", size))
    rows = rows.withColumn("_cell", F.pmod("_hash", F.floor(F.col("_rows") / CELL_ROWS) + 1))
    within = Window.partitionBy("_source", "_cell").orderBy("_hash", f"`{key}`").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_within", F.sum(size).over(within))
    cells = rows.groupBy(F.col("_source").alias("_name"), F.col("_cell").alias("_number")).agg(F.sum(size).alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("_name").orderBy("_number").rowsBetween(Window.unboundedPreceding, -1))
    cells = cells.select("_name", "_number", F.coalesce(before, F.lit(0)).alias("_before"))
    rows = rows.join(cells, F.col("_source").eqNullSafe(F.col("_name")) & (F.col("_cell") == F.col("_number")))

    rows = rows.withColumn("_middle", F.col("_before") + F.col("_within") - F.col(size) / 2)
    copies = F.least(F.greatest(F.ceil((F.col("target") - F.col("_middle")) / F.nullif("source_size", F.lit(0))), F.lit(0)), F.lit(most))
    rows = rows.withColumn("taken", F.when(F.col(size) > 0, copies * F.col(size)).otherwise(0).cast("bigint"))
    number = F.when(F.col("taken") > 0, F.col("taken") / F.col(size)).otherwise(0).cast("int")
    at = reduce(lambda rest, i: F.when(F.col("_weight") == i, F.transform("_shares", lambda x: progress(x, curves[i]))).otherwise(rest), range(1, len(weights)), F.transform("_shares", lambda x: progress(x, curves[0])))
    shares = F.transform(F.slice(F.array(*map(F.lit, range(most))), F.lit(1), number), lambda i: (F.col("_middle") + i * F.col("source_size")) / F.col("target"))
    return rows.withColumn("_shares", shares).select(*(f"`{c}`" for c in docs.columns), "source_size", "target", "taken", at.alias("positions"))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the run takes, sorted by its ``position``."""
    mixed = without(mixed, "position")
    copies = mixed.select("*", F.explode("positions").alias("position")).drop("positions")
    return copies.repartitionByRange("position").sortWithinPartitions("position")
