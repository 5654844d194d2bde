"""Near-duplicate documents by SimHash fingerprints and tables of distances to reference fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import stored, without
from cohortflow.llm.components import connected_components
from cohortflow.llm.words import texts_of

#: Bits of a fingerprint are compared in so many blocks. Two fingerprints that differ in
#: MAX_BITS bits are equal in two blocks at least.
BLOCKS, MAX_BITS = 4, 2
WIDTH = 64 // BLOCKS
#: Reference fingerprints: Walsh functions. The distances of a block to all of them determine its bits.
REFERENCES = [sum((bin(i & j).count("1") & 1) << i for i in range(64)) for j in range(WIDTH)]
#: Cells of up to so many fingerprints are compared pair by pair, larger ones through their neighbours.
CELL = 24


def signed(x: int) -> int:
    """An unsigned 64-bit value as Spark's bigint."""
    return x - (1 << 64) if x >> 63 else x


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash over the shingles of a lower-cased text: a bit is set if it is in over half of the hashes."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), ">u8", n)
    ones = sum(np.unpackbits(hashes[i : i + 4096].view(np.uint8)).reshape(-1, 64).sum(0, np.uint32).astype(np.int64) for i in range(0, n, 4096))
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits`` (the fingerprint as bigint) of every row; texts without words have 0."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [signed(fingerprint(text, shingle)) for text in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(bits, pa.int64())], ["doc_id", "text_hash", "bits"])

    ids = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col), F.xxhash64(text_col).alias("text_hash"))
    return ids.mapInArrow(mapped, "doc_id bigint, text_hash bigint, bits bigint")


def distances(bits: Column, block: int) -> Column:
    """Hamming distances of one block of a fingerprint to all references."""
    mask = signed(((1 << WIDTH) - 1) << block * WIDTH)
    return F.array(*(F.bit_count(bits.bitwiseXOR(F.lit(signed(r))).bitwiseAND(F.lit(mask))) for r in REFERENCES))


def simhash_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at up to MAX_BITS differing bits.

    ``prints`` has distinct ``bits`` with a ``node`` id each. Fingerprints meet in a cell if
    two of their blocks have the same distances to the references. A pair is dropped if any
    distance differs by more than MAX_BITS, and the rest are verified. In a cell with many
    members, each ties itself to its own fingerprint and to those one bit away in the other
    two blocks: members at two bits or fewer share one of these, others do not.
    """
    table = prints.select("node", "bits", *(F.xxhash64(distances(F.col("bits"), i)).alias(f"d{i}") for i in range(BLOCKS)))
    pairs = list(combinations(range(BLOCKS), 2))
    cells = F.array(*(F.struct(F.lit(k).alias("k"), F.col(f"d{i}").alias("x"), F.col(f"d{j}").alias("y")) for k, (i, j) in enumerate(pairs)))
    members = table.select("node", "bits", F.explode(cells).alias("cell"))
    shared = members.groupBy("cell").agg(F.count("node").alias("n")).where("n > 1")
    members = stored(members.join(shared, "cell"), "cells")

    few = members.where(F.col("n") <= CELL)
    a, b = few.alias("a"), few.alias("b")
    gap = [F.abs(sum(x[r] for x in left) - sum(x[r] for x in right)) for left, right in [
        [[distances(F.col(f"{side}.bits"), i) for i in range(BLOCKS)] for side in "ab"]] for r in range(WIDTH)]
    near = F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= MAX_BITS
    compared = a.join(b, "cell").where("a.bits < b.bits").where(F.greatest(*gap) <= MAX_BITS).where(near)

    free = [[1 << i for i in range(64) if i // WIDTH not in pair] for pair in pairs]
    flips = F.array(*(F.array(F.lit(0).cast("bigint"), *(F.lit(signed(x)) for x in bits)) for bits in free))
    around = members.where(F.col("n") > CELL).select("node", "bits", "cell", F.explode(flips[F.col("cell.k")]).alias("flip"))
    around = around.select("node", "cell", F.col("bits").bitwiseXOR(F.col("flip")).alias("near"))
    hubs = around.groupBy("cell", "near").agg(F.min("node").alias("hub"), F.count("node").alias("n")).where("n > 1")
    tied = around.join(hubs, ["cell", "near"]).select("node", "hub")
    return compared.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).union(tied)


def _grouped(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """The fingerprints with ``first``, the smallest ``id`` and ``bits`` that links reach.

    Each distinct fingerprint is a node of its own, so texts that share an id do not link by it.
    """
    each = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    prints = each.groupBy("bits").agg(F.min("doc_id").alias("id")).select("bits", F.struct("id", "bits").alias("node"))
    prints = stored(prints, "distinct_fingerprints")
    found = connected_components(simhash_links(prints.where("node.id is not null")))
    named = prints.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("first"))
    return each.join(named, "bits")


def near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Documents link if their fingerprints differ in MAX_BITS bits or fewer; component_id is
    the smallest id that links reach. Null and empty texts have fingerprint 0 and link like
    any other. Equal fingerprints count as one, so groups of copies cost one comparison.
    A row with a null id gets the component of its fingerprint, null if it has no other row.
    """
    found = _grouped(docs, shingle, id_col, text_col)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id.

    Rows with a null id get one from their text, larger than common ids; so they yield to others.
    Different texts that share an id are documents of their own.
    """
    docs = without(docs, "_id", "_hash")
    own = F.lit(1 << 62) + F.pmod(F.xxhash64(text_col), F.lit(1 << 61))
    named = docs.withColumn("_id", F.coalesce(F.col(id_col).cast("bigint"), own)).withColumn("_hash", F.xxhash64(text_col))
    first = _grouped(named, shingle, "_id", text_col).where("doc_id = first.id and bits = first.bits")
    first = first.groupBy("doc_id", "bits").agg(F.min("text_hash").alias("_hash")).select(F.col("doc_id").alias("_id"), "_hash")
    return named.join(first, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).drop("_id", "_hash")
