"""Passages, fingerprints and vectors against brute force on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cohortflow.llm import simhash
from cohortflow.llm.components import connected_components
from cohortflow.llm.passages import remove_repeated_passages
from cohortflow.llm.simhash import near_duplicates, without_near_duplicates
from cohortflow.llm.vectors import near_vectors

DOC = "doc_id bigint, text string"


def smallest_reachable(ids, links):
    near = {i: {i} for i in ids}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for i in sorted(ids):
        todo = [i]
        while todo:
            if (x := todo.pop()) not in out:
                out[x] = i
                todo += near[x]
    return out


def kept_words(rows, window):
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for k in range(len(words) - window + 1):
            seen = tuple(words[k : k + window])
            first[seen] = min(first.get(seen, i), i) if i is not None else first.get(seen, float("inf"))
    out = []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = {k + j for k in range(len(words) - window + 1) if i is not None and first[tuple(words[k : k + window])] < i for j in range(window)}
        out.append((i, len(words), len(gone), hashlib.sha256(b" ".join(w for k, w in enumerate(words) if k not in gone)).hexdigest()))
    return out


def passage_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["é x", "\x1f"]
    shared = [" ".join(rng.choices(words, k=30)) for _ in range(3)]
    rows = [(i * 7, " \n".join([" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(shared), "\t".join(rng.choices(words, k=5))])) for i in range(60)]
    rows += [(9999, None), (9998, ""), (5, " \n"), (7, shared[0]), (7, shared[0]), (None, shared[1]), (10**12, shared[2] * 2), (3, "a b " * 500), (4, "a b " * 500)]
    return rows


def test_repeated_passages_equal_brute_force(spark, monkeypatch):
    rows = passage_rows()
    for size in (6 << 20, 900):  # one chunk, and many
        monkeypatch.setattr("cohortflow.llm.passages.CHUNK_BYTES", size)
        got = remove_repeated_passages(spark.createDataFrame(rows, DOC).repartition(3), window=8)
        got = got.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256)).collect()
        assert sorted(map(tuple, got), key=str) == sorted(kept_words(rows, 8), key=str)


def test_removed_intervals_and_other_columns(spark):
    text = " ".join("abcdefgh")
    rows = [(1, text, "x"), (2, "z " + text + " z", "y")]
    docs = spark.createDataFrame(rows, "id bigint, body string, N_Words string")
    got = remove_repeated_passages(docs, window=4, id_col="id", text_col="body").orderBy("id").collect()
    assert [r.kept_text for r in got] == [text, "z z"]
    assert [(x.first, x.last) for x in got[1].removed] == [(1, 8)]
    assert remove_repeated_passages(docs.limit(0), 4, "id", "body").count() == 0


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Ä", "B"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(80)]
    for i in range(80, 160):
        copy = rows[rng.randrange(60)][1].split()
        copy[rng.randrange(len(copy))] = "edited"
        rows.append((i, " ".join(copy)))
    rows += [(200, None), (201, " "), (202, rows[3][1]), (None, rows[3][1]), (203, rows[3][1].upper())]
    bits = [reference_fingerprint(t) for _, t in rows]
    links = [(a[0], b[0]) for a, x in zip(rows, bits) for b, y in zip(rows, bits) if None not in (a[0], b[0]) and (x ^ y).bit_count() <= 2]
    want = smallest_reachable([r[0] for r in rows if r[0] is not None], links)
    got = near_duplicates(spark.createDataFrame(rows, DOC)).collect()
    assert sorted((r.doc_id, r.fingerprint) for r in got if r.doc_id is not None) == sorted((i, f"{x:016x}") for (i, _), x in zip(rows, bits) if i is not None)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert near_duplicates(spark.createDataFrame([], DOC)).count() == 0


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    rng = random.Random(4)
    a, b, c, d = (" ".join(f"w{rng.randrange(300)}" for _ in range(40)) for _ in range(4))
    rows = [(1, a), (1, b), (1, b.upper()), (2, a), (3, b), (4, c), (4, c), (5, d), (4, d), (None, c)]
    kept = [(r.doc_id, r.text.lower()) for r in without_near_duplicates(spark.createDataFrame(rows, DOC)).collect()]
    assert sorted(kept) == sorted([(1, a), (1, b), (4, c), (4, d)])


def test_links_of_crowded_cells(spark, monkeypatch):
    rng = random.Random(8)
    prints = {0}
    for _ in range(400):
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) * (rng.random() < 0.5))
    nodes = dict(enumerate(sorted(prints)))
    want = smallest_reachable(nodes, [(a, b) for a, x in nodes.items() for b, y in nodes.items() if (x ^ y).bit_count() <= 2])
    table = spark.createDataFrame([(n, simhash.signed(x)) for n, x in nodes.items()], "node bigint, bits bigint")
    for cell in (1, 6, 10**6):
        monkeypatch.setattr(simhash, "CELL", cell)
        found = {r.node: r.component for r in connected_components(simhash.simhash_links(table)).collect()}
        assert {n: found.get(n, n) for n in nodes} == want


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    all_ = np.concatenate([base, base[:25] * 3 + rng.normal(size=(25, 16)) * 0.8, base[:5], -base[:3]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(all_)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] + [1.0] * 15), (905, [1.0, 2.0]), (906, [float("inf")] * 16)]
    unit = all_ / np.linalg.norm(all_, axis=1, keepdims=True)
    near = np.argwhere(unit @ unit.T >= 0.9)
    want = smallest_reachable([i for i, _ in rows + odd], near.tolist())
    links = np.bincount(near[:, 0], minlength=len(all_)) - 1
    for tile in (6144, 20):
        monkeypatch.setattr("cohortflow.llm.vectors.TILE", tile)
        got = near_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")).collect()
        assert {r.vec_id: r.component_id for r in got} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)
        assert {r.vec_id: r.n_links for r in got} == {i: int(links[i]) if i < len(links) else 0 for i in want}
    assert near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
