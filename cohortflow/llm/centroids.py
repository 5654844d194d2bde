"""Clusters of vectors around centroids, in whole numbers, so that every run gives the same result."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortflow.llm.common import stored

#: Components may not be larger than this, so that squared distances of 2**16 components fit in 63 bits.
LARGEST = 1 << 22
#: Vectors that are assigned together.
TOGETHER = 8192


class Centroids:
    """Finds the nearest centroid of each vector with few distances.

    Centroids are sorted by the sum of their components. For a vector x and a centroid c with d
    components each, d * |x - c|^2 >= (sum(x) - sum(c))^2 + (dev(x) - dev(c))^2, where dev(v) =
    sqrt(d * |v|^2 - sum(v)^2). So the search begins at the vector's own sum and goes outwards: the
    first centroid that the sums rule out ends a direction, and deviations rule out single ones.
    Bounds only skip centroids that are farther than the best so far; what is left is compared exactly.
    """

    def __init__(self, centroids: np.ndarray):
        sums = centroids.sum(1)
        self.order = np.argsort(sums, kind="stable")
        self.points, self.sums = centroids[self.order], sums[self.order]
        self.deviations = self._deviations(self.points, self.sums)

    @staticmethod
    def _deviations(points: np.ndarray, sums: np.ndarray) -> np.ndarray:
        floats = points.astype(np.float64)
        return np.sqrt(np.maximum(points.shape[1] * np.einsum("ij,ij->i", floats, floats) - sums.astype(np.float64) ** 2, 0))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """The number of each vector's nearest centroid (the smaller of equals), its squared distance, and how many distances that took."""
        n, d, k = *vectors.shape, len(self.points)
        sums = vectors.sum(1)
        deviations = self._deviations(vectors, sums)
        # Rounding moves a deviation by less than this.
        slack = 1e-6 * (1 + max(deviations.max(initial=0), self.deviations.max(initial=0), np.abs(sums).max(initial=0), np.abs(self.sums).max(initial=0)))
        best, distance = np.full(n, k), np.full(n, np.iinfo(np.int64).max)
        right = np.searchsorted(self.sums, sums)
        left, computed = right - 1, 0
        rows = np.arange(n)
        while len(rows):
            for side, step in ((right, 1), (left, -1)):
                at = side[rows]
                some = rows[(at >= 0) & (at < k)]
                at = side[some]
                limit = d * distance[some].astype(np.float64) * (1 + 1e-9)
                apart = (sums[some] - self.sums[at]).astype(np.float64) ** 2
                over = apart > limit
                side[some] += step
                side[some[over]] = k if step > 0 else -1
                across = np.maximum(np.abs(deviations[some] - self.deviations[at]) - slack, 0) ** 2
                near = apart + across <= limit
                some, at = some[near], at[near]
                gap = vectors[some] - self.points[at]
                found, number = np.einsum("ij,ij->i", gap, gap), self.order[at]
                computed += len(some)
                better = (found < distance[some]) | (found == distance[some]) & (number < best[some])
                best[some[better]], distance[some[better]] = number[better], found[better]
            rows = rows[(right[rows] < k) | (left[rows] >= 0)]
        return best, distance, computed


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid after one round: the mean of its vectors, rounded down, or itself if it has none."""
    k, d = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, count, sums = Centroids(centroids), np.zeros(k, np.int64), np.zeros((k, d), np.int64)
        for batch in batches:
            points = _matrix(batch.column(0), d)
            for i in range(0, len(points), TOGETHER):
                part = points[i : i + TOGETHER]
                cluster = search.nearest(part)[0]
                count += np.bincount(cluster, minlength=k)
                np.add.at(sums, cluster, part)
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some]), pa.array(sums[some].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    each = vectors.select("vector").mapInArrow(totals, "cluster bigint, n bigint, sums array<bigint>")
    parts = each.select("cluster", "n", F.posexplode("sums").alias("at", "part"))
    sums = parts.groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in sums.collect():  # one row for each component of each centroid
        moved[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, length: int = 64, scale: int = 64, seed: int = 1,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``vector`` (whole numbers), ``cluster``, ``distance`` (squared) and ``centroid`` of every usable vector.

    Usable vectors have exactly ``length`` components, none null or non-finite; others have no row.
    Components become floor(scale * x), which must not exceed LARGEST. The first centroids are the
    vectors whose ids have the smallest SHA-256 with the seed, so a table with fewer vectors than
    ``clusters`` has fewer clusters. In each round every centroid moves to the mean of its vectors,
    rounded down. Of equally near centroids the smaller number wins. Rows that share an id all count.

    Only the centroids, and one sum for each of their components, travel between tasks and the Spark driver.
    """
    vector = F.col(f"`{vector_col}`")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x.cast("double")))
    good = vectors.where((F.size(vector) == length) & finite).select(F.col(f"`{id_col}`").cast("bigint").alias("vec_id"), whole_numbers(vector, scale).alias("vector"))
    too_large = F.exists("vector", lambda x: F.abs(x) > LARGEST)
    checked = F.when(too_large, F.raise_error(F.lit(f"a vector has a component beyond {LARGEST // scale}"))).otherwise(F.col("vector"))
    points = stored(good.select("vec_id", checked.alias("vector")), "whole_vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(drawn, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, length)
    if len(centroids):
        for _ in range(rounds):
            centroids = _moved(points, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Centroids(centroids)
        for batch in batches:
            points = _matrix(batch.column(1), length)
            found = [search.nearest(points[i : i + TOGETHER])[:2] for i in range(0, len(points), TOGETHER)]
            cluster, distance = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "vector", "cluster", "distance"])

    rows = points.mapInArrow(assigned, "vec_id bigint, vector array<bigint>, cluster int, distance bigint")
    table = points.sparkSession.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    return rows.join(F.broadcast(table), "cluster").select("vec_id", "vector", "cluster", "distance", "centroid")


def with_inertia(clustered: DataFrame) -> DataFrame:
    """``clustered`` with ``cluster_inertia`` and ``inertia``: the squared distances summed over the row's cluster and over all rows."""
    each = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # one row for each cluster
    both = each.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    return clustered.join(F.broadcast(both), "cluster")
