"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that links reach) for every linked node.

    ``links`` has the columns ``a`` and ``b``; nulls and loops are ignored. Each pass ties
    the larger neighbours of every node to its smallest neighbour, then the smaller ones,
    until all links are stars around the components' smallest nodes. The passes grow with
    the logarithm of the longest path, and each is written to the shared folder.
    """
    ends = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v and a is not null and b is not null")
    edges, before = stored(ends.distinct(), "links"), None
    while (now := edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges, before = stored(smaller.union(least).distinct(), "links"), now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
