"""Remove passages that already stand in an earlier document."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.common import text_bytes, without
from cohortflow.llm.words import blocks, packed, texts_of, unpacked, window_hashes, word_hashes

#: Bytes of text in one chunk of neighbouring documents.
CHUNK_BYTES = 6 << 20
#: Quantiles of the ids; chunks divide the range between two of them evenly.
QUANTILES = 128

RESULT = "kept_text string, n_words bigint, n_removed bigint, removed array<struct<first:bigint,last:bigint>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every word that a window of ``window`` words covers which also starts in a document with a smaller id.

    Adds to the input's columns (replacing those of the same names) ``kept_text`` (the other
    words, joined by one space), ``n_words``, ``n_removed`` and ``removed``, the maximal
    removed intervals as first and last word. Windows are judged on the input texts.

    Documents lie in chunks that follow the order of the ids. Each chunk sends the distinct
    Rabin-Karp hashes of its windows to the hash's bucket, and hears which of them stand in
    an earlier chunk; so a passage that all documents share costs one hash per chunk.

    Null and empty texts have no words. Rows with a null id keep all words and take none
    from others; rows that share an id take none from each other.
    """
    docs = without(docs, "kept_text", "n_words", "n_removed", "removed", "_chunk")
    parts = max(1, -(-text_bytes(docs, text_col) // CHUNK_BYTES))
    keyed = docs.withColumn("_chunk", _chunk(docs, id_col, text_col, parts))

    def hashes(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        chunk, found = key[0].as_py(), np.empty(0, np.uint64)
        if chunk >= 0:
            texts = texts_of(rows[text_col])
            found = np.unique(np.concatenate([found, *(_windows(texts[a:b], window)[0] for a, b in blocks(texts))]))
        edges = np.searchsorted((found >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
        full = [i for i in range(parts) if edges[i] < edges[i + 1]]
        return pa.table({
            "bucket": pa.array(full, pa.int64()), "_chunk": pa.array([chunk] * len(full), pa.int64()),
            "hashes": pa.array([packed(found[edges[i] : edges[i + 1]]) for i in full], pa.binary())})

    def repeats(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_chunk")
        lists = [unpacked(x) for x in rows["hashes"].to_pylist()]
        every = np.concatenate(lists)
        order = np.argsort(every, kind="stable")
        again = np.zeros(len(every), bool)
        again[order[1:]] = every[order[1:]] == every[order[:-1]]
        cuts = np.cumsum([0, *map(len, lists)])
        told = [x[again[a:b]] for x, a, b in zip(lists, cuts, cuts[1:])]
        kept = [i for i, x in enumerate(told) if len(x)]
        return pa.table({"_chunk": rows["_chunk"].take(pa.array(kept, pa.int64())),
                         "hashes": pa.array([packed(told[i]) for i in kept], pa.binary())})

    def cut(key: tuple[pa.Scalar], rows: pa.Table, earlier: pa.Table) -> pa.Table:
        known = np.sort(np.concatenate([np.empty(0, np.uint64), *map(unpacked, earlier["hashes"].to_pylist())]))
        rows = rows.sort_by(id_col)
        return _removed(rows, texts_of(rows[text_col]), rows[id_col], known, window, key[0].as_py() >= 0).select(names)

    schema = T.StructType(docs.schema.fields + T.StructType.fromDDL(RESULT).fields)
    names = schema.names
    found = keyed.select("_chunk", text_col).groupBy("_chunk").applyInArrow(hashes, "bucket bigint, _chunk bigint, hashes binary")
    earlier = found.groupBy("bucket").applyInArrow(repeats, "_chunk bigint, hashes binary")
    return keyed.groupBy("_chunk").cogroup(earlier.groupBy("_chunk")).applyInArrow(cut, schema)


def _chunk(docs: DataFrame, id_col: str, text_col: str, parts: int):
    """Number of a row's chunk: it never falls as the id grows. Rows without an id get negative numbers."""
    levels = [i / QUANTILES for i in range(QUANTILES + 1)]
    edges = docs.agg(F.percentile_approx(id_col, levels, 10 * QUANTILES)).first()[0] or [0]
    steps = -(-parts // QUANTILES) if parts > QUANTILES else 1
    lows = sorted(set(edges))
    if steps == 1:  # fewer chunks than quantiles
        lows = lows[:: max(1, len(lows) // parts)]
    value = F.col(id_col)
    at = F.greatest(F.size(F.filter(F.array(*map(F.lit, lows)), lambda x: x <= value)), F.lit(1))
    low = F.element_at(F.array(*map(F.lit, lows)), at).cast("double")
    high = F.element_at(F.array(*map(F.lit, [*lows[1:], max(edges) + 1])), at).cast("double")
    inner = F.least(F.greatest(F.floor((value - low) / (high - low) * steps), F.lit(0)), F.lit(steps - 1))
    spread = -1 - F.pmod(F.xxhash64(text_col), F.lit(parts))
    return F.when(value.isNull(), spread).otherwise(at * steps + inner).cast("bigint")


def _windows(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, first = word_hashes(texts)
    return *window_hashes(words, first, window), first


def _removed(rows: pa.Table, texts: list[bytes], ids: pa.ChunkedArray, known: np.ndarray, window: int, judged: bool) -> pa.Table:
    """The rows with their kept words; ``known`` are the hashes of earlier chunks, the rows stand in the order of ids."""
    found = [_windows(texts[a:b], window) for a, b in blocks(texts)]
    base = np.cumsum([0, *(f[-1] for *_, f in found)])
    first = np.concatenate([*(f[:-1] + b for (*_, f), b in zip(found, base)), base[-1:]])
    covered = np.zeros(base[-1] + 1, np.int64)
    if judged:
        hashes = np.concatenate([h for h, *_ in found])
        starts = np.concatenate([s + b for (_, s, _), b in zip(found, base)])
        again = np.zeros(len(hashes), bool)
        if len(known):
            again = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
        rank = np.unique(ids.to_numpy(), return_inverse=True)[1]
        owner = rank[np.searchsorted(first, starts, "right") - 1]
        order = np.argsort(hashes, kind="stable")
        head = np.ones(len(order), bool)
        head[1:] = hashes[order[1:]] != hashes[order[:-1]]
        lead = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
        again[order] |= owner[order] > owner[lead]
        np.add.at(covered, starts[again], 1)
        np.add.at(covered, starts[again] + window, -1)
    covered = np.cumsum(covered)[:-1] > 0
    kept, removed, spans = [], [], []
    for text, a, b in zip(texts, first, first[1:]):
        words, gone = text.split(), covered[a:b]
        n = int(gone.sum())
        if n:
            words = compress(words, ~gone)
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            spans.append([{"first": int(x), "last": int(y) - 1} for x, y in zip(edges[::2], edges[1::2])])
        else:
            spans.append([])
        kept.append(b" ".join(words))
        removed.append(n)
    interval = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    for name, column in (("kept_text", pa.array(kept, pa.binary()).cast(pa.string())), ("n_words", pa.array(np.diff(first), pa.int64())),
                         ("n_removed", pa.array(removed, pa.int64())), ("removed", pa.array(spans, interval))):
        rows = rows.append_column(name, column)
    return rows
