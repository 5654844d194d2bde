"""Score texts with a word-pair language model of any size."""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import TemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import stored, text_bytes
from cohortflow.llm.words import blocks, packed, texts_of, unpacked, word_hashes

#: Bytes of text that are worked on together; the model has one bucket for each such amount.
CHUNK_BYTES = 6 << 20
#: Stands for the end of a text, and before its first word.
END = np.uint64(0x5BD1E995C2B2AE35)
#: The successors of one context lie in so many buckets, so that a very common word doesn't fill one.
SPREAD = 16
#: The pair counts of a context weigh against single words as its count against BACK + SHARE * its count.
BACK, SHARE = 20.0, 1.0
#: Steps in which a count may double before it takes the next code.
STEPS = 8

LOW = np.uint64(0xFFFFFFFF)
COUNTED = "bucket bigint, words binary, counts binary, pairs binary, pair_counts binary"
MODEL = "bucket bigint, tokens bigint, distinct bigint, words binary, counts binary, contexts binary, pointers binary, low binary, low_bits int, successors binary, codes binary"


class Grams(NamedTuple):
    """Distinct words and word pairs of some texts in the order of their buckets; the tokens point to them."""

    words: np.ndarray
    word_counts: np.ndarray
    word_at: np.ndarray
    word_edges: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    pair_at: np.ndarray
    pair_edges: np.ndarray
    context_at: np.ndarray
    first: np.ndarray


def grams(texts: list[bytes], buckets: int) -> Grams:
    """Tokens are the words, lower-cased from A to Z, and one end for each text."""
    hashes, first = word_hashes(texts, lower=True)
    tokens = np.insert(hashes, first[1:], END)
    before = np.concatenate([[END], tokens[:-1]])
    words, word_at, word_counts = np.unique(np.append(tokens, END), return_inverse=True, return_counts=True)
    word_counts[word_at[-1]] -= 1  # the END added above only gives the first context its place
    edges = np.searchsorted((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))

    of = (before >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    of = (of + (tokens >> np.uint64(32)) % np.uint64(SPREAD) * np.uint64(buckets // SPREAD + 1)) % np.uint64(buckets)
    pairs = (before & LOW) << np.uint64(32) | tokens & LOW
    order = np.lexsort((pairs, of))
    pairs, of = pairs[order], of[order]
    head = np.ones(len(order), bool)
    head[1:] = (pairs[1:] != pairs[:-1]) | (of[1:] != of[:-1])
    pair_at = np.empty(len(order), np.int64)
    pair_at[order] = np.cumsum(head) - 1
    starts = np.flatnonzero(head)
    return Grams(words, word_counts, word_at[:-1], edges, pairs[starts], np.diff(starts, append=len(order)), pair_at,
                 np.searchsorted(of[starts], np.arange(buckets + 1)), np.append(word_at[-1], word_at[:-2]), first + np.arange(len(first)))


def planes(x: np.ndarray) -> bytes:
    """Whole numbers as byte planes, of which the upper ones are mostly zero."""
    return x.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel().astype(np.int64)


def elias_fano(ascending: np.ndarray) -> tuple[bytes, bytes, int]:
    """Ascending numbers: the upper bits as gaps in unary, and the lower ones as they are, with how many these are."""
    bits = max(0, int(ascending[-1] // len(ascending)).bit_length() - 1) if len(ascending) else 0
    high = (ascending >> bits) + np.arange(len(ascending))
    unary = np.zeros(int(high[-1]) + 1 if len(high) else 0, bool)
    unary[high] = True
    return np.packbits(unary).tobytes(), np.packbits(ascending[:, None] >> np.arange(bits) & 1).tobytes(), bits


def from_elias_fano(high: np.ndarray, low: np.ndarray, bits: int) -> np.ndarray:
    at = np.flatnonzero(np.unpackbits(high))
    rest = np.unpackbits(low)[: len(at) * bits].reshape(len(at), bits).astype(np.int64) @ (1 << np.arange(bits))
    return (at - np.arange(len(at)) << bits) + rest


class Trie:
    """One bucket of a model: contexts, and by their pointers the successors of each, with the code of the pair's count.

    The levels lie in a file without a name that is mapped to memory, so that only pages in use need any.
    """

    def __init__(self, row: dict):
        levels = [row[x] for x in ("words", "counts", "contexts", "pointers", "low", "successors", "codes")]
        with TemporaryFile() as file:
            file.write(b"".join(x + b"\0" * (-len(x) % 8) for x in levels) + b"\0")
            file.flush()
            data = np.memmap(file, np.uint8, "r")
        starts = np.cumsum([0, *(len(x) + -len(x) % 8 for x in levels)])
        words, counts, contexts, pointers, low, successors, codes = (data[a : a + len(x)] for a, x in zip(starts, levels))
        self.words, self.counts, self.contexts, self.successors, self.codes = words.view("<u8"), counts.view("<i8"), contexts.view("<u4"), successors.view("<u4"), codes
        self.pointers = from_elias_fano(pointers, low, row["low_bits"])

    def count(self, words: np.ndarray) -> np.ndarray:
        """How often each word stands in the training texts."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.counts[at], 0)

    def code(self, pairs: np.ndarray) -> np.ndarray:
        """Codes of the pairs' counts: each pair's context names a range, in which the successor is searched; 0 if it isn't there."""
        if not len(self.contexts):
            return np.zeros(len(pairs), np.uint8)
        context, successor = (pairs >> np.uint64(32)).astype(np.uint32), (pairs & LOW).astype(np.uint32)
        at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        low = self.pointers[at]
        high = np.where(self.contexts[at] == context, self.pointers[at + 1], low)
        last = high
        while (low < high).any():
            middle = np.minimum((low + high) // 2, len(self.successors) - 1)
            less = (self.successors[middle] < successor) & (low < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, np.minimum(high, middle))
        at = np.minimum(low, len(self.successors) - 1)
        return np.where((low < last) & (self.successors[at] == successor), self.codes[at], 0).astype(np.uint8)


def summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the sum of each one's counts."""
    every, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every = every[order]
    starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[: len(every)])
    return every[starts], np.add.reduceat(n[order], starts) if len(starts) else n


def build(rows: pa.Table) -> pa.Table:
    """The levels of one bucket from the counts of all workers."""
    words, counts = summed(*([f(x) for x in rows[c].to_pylist()] for c, f in (("words", unpacked), ("counts", from_planes))))
    pairs, pair_counts = summed(*([f(x) for x in rows[c].to_pylist()] for c, f in (("pairs", unpacked), ("pair_counts", from_planes))))
    contexts, begins = np.unique((pairs >> np.uint64(32)).astype("<u4"), return_index=True)
    high, low, bits = elias_fano(np.append(begins, len(pairs)))
    codes = np.minimum(1 + np.floor(STEPS * np.log2(np.maximum(pair_counts, 1)) + 1e-9), 255).astype(np.uint8)
    return pa.Table.from_pylist([{
        "bucket": rows["bucket"][0].as_py(), "tokens": int(counts.sum()), "distinct": len(words), "words": words.astype("<u8").tobytes(), "counts": counts.astype("<i8").tobytes(),
        "contexts": contexts.tobytes(), "pointers": high, "low": low, "low_bits": bits, "successors": (pairs & LOW).astype("<u4").tobytes(), "codes": codes.tobytes()}],
        pa.schema([(n, {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[t]) for n, t in (x.split() for x in MODEL.split(", "))]))


def train(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Count all words and word pairs of the texts. The model is a stored table with one trie for each bucket of pairs."""
    buckets = text_bytes(docs, text_col) // CHUNK_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(0))
            for a, b in blocks(texts, CHUNK_BYTES):
                g = grams(texts[a:b], buckets)
                rows = []
                for i in range(buckets):
                    w, p = slice(*g.word_edges[i : i + 2]), slice(*g.pair_edges[i : i + 2])
                    if len(g.words[w]) or len(g.pairs[p]):
                        rows.append((i, packed(g.words[w]), planes(g.word_counts[w]), packed(g.pairs[p]), planes(g.pair_counts[p])))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [x.split()[0] for x in COUNTED.split(", ")])

    return stored(docs.select(text_col).mapInArrow(count, COUNTED).groupBy("bucket").applyInArrow(build, MODEL), "language_model")


def score_texts(docs: DataFrame, trained: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where ``trained`` holds, and score all: ``doc_id``, ``trained``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Scores are log10 probabilities of a text's words and its end. ``base_score`` takes each word by itself:
    (c + 0.5) / (N + 0.5 * (V + 1)). ``score`` also uses the word before: its pairs' counts, smoothed by that probability.
    n_known: tokens that the training texts hold. Null and empty texts are just an end. A null
    ``trained`` counts as false. Rows with null or equal ids are scored one by one.

    A chunk of documents asks each bucket of the model once for its distinct words and pairs, so
    common ones cost little and no task holds the model.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"))
    model = train(rows.where("trained"))
    total = model.agg(F.max("bucket"), F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    buckets = text_bytes(rows.where("trained")) // CHUNK_BYTES + 1
    n, base = total[1], total[1] + 0.5 * (total[2] + 1)
    chunks = text_bytes(rows) // CHUNK_BYTES + 1
    keyed = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))

    def ask(key: tuple[pa.Scalar], docs: pa.Table) -> pa.Table:
        g = grams(texts_of(docs["text"]), buckets)
        w, p = g.word_edges, g.pair_edges
        full = [i for i in range(buckets) if w[i] < w[i + 1] or p[i] < p[i + 1]]
        return pa.table({"bucket": pa.array(full, pa.int64()), "chunk": pa.array([key[0].as_py()] * len(full), pa.int64()),
                         "words": pa.array([packed(g.words[w[i] : w[i + 1]]) for i in full], pa.binary()),
                         "pairs": pa.array([packed(g.pairs[p[i] : p[i + 1]]) for i in full], pa.binary())})

    def answer(asked: pa.Table, tries: pa.Table) -> pa.Table:
        trie = Trie(tries.to_pylist()[0]) if len(tries) else None
        words, pairs = [], []
        for w, p in zip(asked["words"].to_pylist(), asked["pairs"].to_pylist()):
            w, p = unpacked(w), unpacked(p)
            words.append(planes(trie.count(w) if trie else np.zeros(len(w))))
            pairs.append((trie.code(p) if trie else np.zeros(len(p), np.uint8)).tobytes())
        return pa.table({"bucket": asked["bucket"], "chunk": asked["chunk"], "counts": pa.array(words, pa.binary()), "codes": pa.array(pairs, pa.binary())})

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        g, answers = grams(texts_of(docs["text"]), buckets), answers.sort_by("bucket")
        counts = np.concatenate([from_planes(x) for x in answers["counts"].to_pylist()])
        codes = np.concatenate([np.frombuffer(x, np.uint8) for x in answers["codes"].to_pylist()])
        c = counts[g.word_at]
        alone = (c + 0.5) / base
        context = counts[g.context_at]
        pair = np.where(codes > 0, 2.0 ** ((codes - 1.0) / STEPS), 0)[g.pair_at]
        back = BACK + SHARE * context
        both = (pair + back * alone) / (context + back)
        sums = [np.add.reduceat(x, g.first[:-1]) for x in ((c > 0).astype(np.int64), np.log10(alone), np.log10(both))]
        return pa.table({"doc_id": docs["doc_id"], "trained": docs["trained"], "n_tokens": np.diff(g.first), "n_known": sums[0],
                         "train_tokens": np.full(len(docs), n, np.int64), "base_score": sums[1], "score": sums[2]})

    asked = keyed.groupBy("chunk").applyInArrow(ask, "bucket bigint, chunk bigint, words binary, pairs binary")
    answers = asked.groupBy("bucket").cogroup(model.groupBy("bucket")).applyInArrow(answer, "bucket bigint, chunk bigint, counts binary, codes binary")
    return keyed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
