"""Reproducible shuffling of a whole table into equal shards."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortflow.llm.common import stored, without

#: Rounds of the Feistel network.
ROUNDS = 6


def number_rows(rows: DataFrame, keys: list[str], name: str = "row_number") -> DataFrame:
    """Number all rows from 0 without gaps in the order of ``keys``, however the input is split.

    Rows are sorted by ranges of the keys; a table with one row for each range gives it its first
    number. Nulls come first, and rows with equal keys are numbered in any order.
    """
    rows = without(rows, name, "_tie", "_at", "_range", "_before")
    spread = rows.withColumn("_tie", F.monotonically_increasing_id())  # splits rows with equal keys
    order = [F.col(f"`{k}`") for k in keys] + [F.col("_tie")]
    ordered = spread.repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie")
    placed = stored(ordered.withColumn("_at", F.monotonically_increasing_id()), "numbered")  # a partition's number, then 33 bits for the row
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    before = F.sum("n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    firsts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(firsts), "_range").select(*(F.col(f"`{c}`") for c in rows.columns), number.alias(name))


class Permutation:
    """A pseudo-random permutation of 0 to n - 1: a Feistel network over a * b >= n numbers.

    A number that leaves the range is sent on until it is back inside. At most a of the a * b
    numbers lie outside, about the square root of n, so the longest such walk is found
    beforehand and the column expression takes exactly as many steps.
    """

    def __init__(self, n: int, seed: int = 0):
        self.n, self.seed = n, seed
        self.a = isqrt(max(n - 1, 0)) + 1
        self.b = max(1, -(-n // self.a))
        self.keys = [(seed * ROUNDS + i) * 0x9E3779B1 % (1 << 31) for i in range(1, ROUNDS + 1)]
        self.walk = 0
        for outside in range(n, self.a * self.b if n else 0):
            x, steps = self.step(outside), 1
            while x >= n and x != outside:  # a circle outside the range is never entered
                x, steps = self.step(x), steps + 1
            self.walk = max(self.walk, steps)

    def step(self, x: int) -> int:
        """One pass of the network over a plain number."""
        left, right = divmod(x, self.b)
        for i, key in enumerate(self.keys):
            if i % 2:
                right = (right + self._noise(left, key)) % self.b
            else:
                left = (left + self._noise(right, key)) % self.a
        return left * self.b + right

    @staticmethod
    def _noise(x, key):
        """Quadratic congruences below 2**62, alike for plain numbers and for columns."""
        p = 2147483629
        y = (x % p + key) % p
        y = (y * y + key) % p
        return (y * (y % 1048573 + 7) + x) % p

    def column(self, x: Column) -> Column:
        """Where row x goes."""
        def once(v: Column) -> Column:
            pair = F.struct(((v - v % self.b) / self.b).cast("bigint").alias("l"), (v % self.b).alias("r"))
            rounds = F.array(*(F.struct(F.lit(i % 2).alias("odd"), F.lit(k).cast("bigint").alias("key")) for i, k in enumerate(self.keys)))

            def turn(s: Column, k: Column) -> Column:
                noise = self._noise(F.when(k["odd"] == 1, s["l"]).otherwise(s["r"]), k["key"])
                return F.struct(F.when(k["odd"] == 1, s["l"]).otherwise((s["l"] + noise) % self.a).alias("l"),
                                F.when(k["odd"] == 1, (s["r"] + noise) % self.b).otherwise(s["r"]).alias("r"))

            return F.aggregate(rounds, pair, turn, lambda s: s["l"] * self.b + s["r"])

        steps = F.sequence(F.lit(0), F.lit(self.walk))
        return F.aggregate(steps, x.cast("bigint"), lambda v, i: F.when((i == 0) | (v >= self.n), once(v)).otherwise(v))


def assign_shards(rows: DataFrame, keys: list[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """The rows with ``shard`` and ``slot``, their place in it: a random order that can be computed.

    The shards' sizes differ by one row at most. Row number r goes to place p of the
    permutation, which is slot p // shards of shard p % shards. Rows are numbered in the order
    of ``keys``, nulls first and equal rows in any order. Columns of these names are replaced.
    """
    numbered = number_rows(without(rows, "shard", "slot"), keys, "_row")
    place = Permutation(numbered.count(), seed).column(F.col("_row"))
    placed = numbered.withColumn("_row", place)
    return placed.withColumn("shard", (F.col("_row") % shards).cast("int")).withColumn("slot", F.floor(F.col("_row") / shards)).drop("_row")
