"""Near-duplicate embeddings by products of quantised tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import stored
from cohortflow.llm.components import connected_components

#: Vectors in one tile; a task compares two tiles.
TILE = 6144
#: Rows of a tile that are multiplied at once.
STRIP = 512


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, the scale of each, and the length of what rounding leaves."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def linked(left: np.ndarray, right: np.ndarray, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors with a cosine of ``least`` or more, in parts; ``same``: only i < j.

    For v = s*q + r and w = t*p + u, v.w differs from s*t*(q.p) by |r| + |u| + |r||u| at most.
    Only pairs that this bound allows are computed in double precision.
    """
    (q, s, r), (p, t, u) = quantised(left), quantised(right)
    across = p.astype(np.float32).T
    for i in range(0, len(left), STRIP):
        to = slice(i, i + STRIP)
        dots = q[to].astype(np.float32) @ across  # whole numbers below 2**24, so exact
        slack = (1 + r[to].max()) * (1 + u.max()) - 1 + 1e-6
        a, b = np.nonzero(dots >= np.outer((least - slack) / s[to], 1 / t).astype(np.float32) * np.float32(1 - 1e-6))
        bound = s[a + i] * t[b] * dots[a, b] + r[a + i] + u[b] + r[a + i] * u[b]
        a += i
        keep = (bound >= least - 1e-9) & ((a < b) | (not same))
        a, b = a[keep], b[keep]
        for j in range(0, len(a), 1 << 16):
            x, y = a[j : j + (1 << 16)], b[j : j + (1 << 16)]
            keep = np.einsum("ij,ij->i", left[x], right[y]) >= least
            yield x[keep], y[keep]


def merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; ``parent`` names each member's group by its first member."""
    while (apart := parent[a] != parent[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b]))
        while (up := parent[parent] != parent).any():
            parent[up] = parent[parent[up]]


def compare_tiles(rows: pa.Table, least: float) -> pa.Table:
    """Links within one tile or between two: per vector, how many, and one member of its group."""
    tile = rows["tile"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    flat = rows["embedding"].combine_chunks()
    unit = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
    unit = unit / np.abs(unit).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    one = np.flatnonzero(tile == tile.min())
    two = np.flatnonzero(tile != tile.min())
    links, parent = np.zeros(len(ids), np.int64), np.arange(len(ids))
    same = rows["own"][0].as_py()
    if same or len(two):
        two = one if same else two
        for a, b in linked(unit[one], unit[two], least, same):
            a, b = one[a], two[b]
            links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
            merge(parent, a, b)
    found = np.flatnonzero(links)
    return pa.table({"vec_id": ids[found], "links": links[found], "root": ids[parent[found]]})


def near_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors at a cosine of ``least`` or more), ``component_id`` and ``kept``.

    component_id is the smallest id that links reach, and kept marks that vector. Vectors that
    are null, empty or zero, or hold a null or non-finite component, link with nothing, nor do
    vectors of different lengths or with a null id. Rows that share an id count as one node.

    Every vector belongs to one tile and travels to each pair of tiles that holds it. A task
    returns counts and a spanning link for each vector, never the pairs themselves.
    """
    each = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    good = each.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    tiles = max(1, -(-good.count() // TILE))
    dealt = good.select("*", F.size("embedding").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).alias("tile"),
                        F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("other"))
    pair = dealt.select("size", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"),
                        (F.col("tile") == F.col("other")).alias("own"), "tile", "vec_id", "embedding")
    found = stored(pair.groupBy("size", "i", "j").applyInArrow(lambda rows: compare_tiles(rows, least), "vec_id bigint, links bigint, root bigint"), "vector_links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    out = each.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
