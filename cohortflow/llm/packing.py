"""Pack documents of any length into training sequences of one length."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortflow.llm.common import stored
from cohortflow.llm.tokens import encoder
from cohortflow.llm.words import blocks, texts_of

#: Texts that are encoded together.
TOGETHER = 4 << 20
#: A piece may leave so much of its place empty, as a share of its document.
SLACK = 0.01

PIECES = "worker int, bin bigint, at bigint, doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


class Classes:
    """Harmonic classes: a place of class j holds capacity // j tokens, and j places fill a sequence."""

    def __init__(self, capacity: int):
        places = {capacity // j: j for j in range(capacity, 0, -1)}  # the fewest places of each size
        self.sizes = np.array(sorted(places))
        self.counts = {s: capacity // s for s in places}

    def cut(self, tokens: int) -> list[tuple[int, int]]:
        """Lengths of a document's pieces, and the size of the place that each takes."""
        pieces, rest, slack = [], tokens, int(tokens * SLACK)
        whole = int(self.sizes[-1])
        pieces += [(whole, whole)] * (rest // whole)
        rest %= whole
        while rest:
            i = int(np.searchsorted(self.sizes, rest))
            place = int(self.sizes[i])
            if place - rest > slack:
                place = int(self.sizes[i - 1])
            pieces.append((min(rest, place), place))
            rest -= pieces[-1][0]
        return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts and place their ids in sequences of at most ``capacity``; one row for each piece of a document.

    Returns ``doc_id``, ``start`` (the document's ids before the piece), ``length``, ``doc_tokens``
    (all ids of the document, its end id included), ``sequence_id``, ``offset`` (where the piece
    stands in its sequence) and ``ids`` (4 bytes each, lowest first). Pieces of a sequence follow
    each other without gaps. ``tokenizer`` is the path of a tokenizer's JSON file.

    Each worker cuts its documents at the sizes of the harmonic classes, and fills a sequence of
    a class with a fixed number of pieces. What is left in its unfinished sequences, one of each class
    at most, joins one stream over all workers, which is cut every ``capacity`` ids.
    So only the last sequence of all may be short. Sequences are numbered in the order of the workers'
    rows; one of the stream follows the full ones of the worker that completes it.

    Null and empty texts have just the end id. Rows with a null id, or that share an id, are
    documents of their own.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, encode, classes = TaskContext.get().partitionId(), encoder(model.value, end_id), Classes(capacity)
        open_bins: dict[int, list[tuple]] = {int(s): [] for s in classes.sizes}
        bins = 0
        for batch in batches:
            texts, keys = texts_of(batch.column(1)), batch.column(0).to_pylist()
            for a, b in blocks(texts, TOGETHER):
                ids, begins = encode(texts[a:b])
                full = []
                for key, first, last in zip(keys[a:b], begins.tolist(), begins[1:].tolist()):
                    start = 0
                    for length, place in classes.cut(last - first):
                        held = open_bins[place]
                        held.append((key, start, length, last - first, ids[first + start : first + start + length].tobytes()))
                        start += length
                        if len(held) == classes.counts[place]:
                            full += _rows(worker, bins, held)
                            bins += 1
                            open_bins[place] = []
                yield _batch(full)
        yield _batch(_rows(worker, -1, [x for held in open_bins.values() for x in held]))

    each = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(each.mapInArrow(packed, PIECES), "pieces")
    full, left = F.max("bin") + 1, F.sum(F.when(F.col("bin") < 0, F.col("length")))
    workers = pieces.groupBy("worker").agg(full.alias("full"), F.coalesce(left, F.lit(0)).alias("left"))  # one row for each task that wrote pieces
    before = Window.orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("worker").rowsBetween(1, Window.unboundedFollowing)
    firsts = workers.select("*", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("full", "left")))
    # sequences of the stream that are complete before and after each worker, and the full ones up to it and up to the next that completes one
    firsts = firsts.select("worker", "full_before", "left_before", (F.col("full_before") + F.col("full")).alias("full_here"),
                           F.floor(F.col("left_before") / capacity).alias("cut_before"), F.floor((F.col("left_before") + F.col("left")) / capacity).alias("cut_here"))
    completes = F.when(F.col("cut_here") > F.col("cut_before"), F.col("full_here"))
    firsts = firsts.withColumn("full_next", F.coalesce(F.min(completes).over(after), F.max("full_here").over(Window.partitionBy(F.lit(0)))))
    pieces = pieces.join(F.broadcast(firsts), "worker")
    rest = ["doc_id", "start", "length", "doc_tokens"]
    whole = pieces.where("bin >= 0").select(*rest, (F.col("full_before") + F.col("cut_before") + F.col("bin")).alias("sequence_id"), F.col("at").alias("offset"), "ids")

    stream = pieces.where("bin < 0").withColumn("at", F.col("left_before") + F.col("at"))
    cuts = F.sequence(F.floor(F.col("at") / capacity), F.floor((F.col("at") + F.col("length") - 1) / capacity))
    cut = stream.withColumn("bin", F.explode(cuts)).withColumn("from", F.greatest(F.col("bin") * capacity - F.col("at"), F.lit(0)))
    cut = cut.withColumn("to", F.least((F.col("bin") + 1) * capacity - F.col("at"), F.col("length")))
    full = F.when(F.col("bin") < F.col("cut_here"), F.col("full_here")).otherwise(F.col("full_next"))
    return whole.union(cut.select(
        "doc_id", F.col("start") + F.col("from"), F.col("to") - F.col("from"), "doc_tokens", full + F.col("bin"),
        F.col("at") + F.col("from") - F.col("bin") * capacity, F.expr("substring(ids, cast(`from` * 4 + 1 as int), cast((`to` - `from`) * 4 as int))")))


def _rows(worker: int, number: int, held: list[tuple]) -> list[tuple]:
    rows, at = [], 0
    for key, start, length, tokens, ids in held:
        rows.append((worker, number, at, key, start, length, tokens, ids))
        at += length
    return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.int64()] * 6, pa.binary()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], [x.split()[0] for x in PIECES.split(", ")])
