"""Mixing, quality, token files, language model, packing and sharding on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortflow.llm import language_model
from cohortflow.llm.common import stored
from cohortflow.llm.language_model import elias_fano, from_elias_fano, score_texts
from cohortflow.llm.mixing import in_training_order, mix_sources, progress
from cohortflow.llm.packing import Classes, pack_documents
from cohortflow.llm.quality_model import fit_rules, score
from cohortflow.llm.quality_rules import judge, learn_rules, verdict
from cohortflow.llm.sharding import Permutation, assign_shards
from cohortflow.llm.text_statistics import COUNTS, with_statistics
from cohortflow.llm.token_files import from_planes, read_tokens, to_planes, write_tokens
from cohortflow.llm.tokens import Encoder

DOC = "doc_id bigint, text string"
ODD = [None, "", " \n\t", "one", "a<|endoftext|> b", "É́ é ́z \x85d", "ΑΣ Σ", "it's 'S 12345 don't", "\x1f\x00 a\x0bc", "日本語 テキスト。", "a" * 3000 + " b"]


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts(n: int, seed: int, most: int = 120) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices("the of Sea boat, river. stone CLOUD wind 42 x".split(), k=rng.randint(1, most))) for _ in range(n)]


def expected_ids(path: str, text: str | None, end: int) -> list[int]:
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [*ODD, *texts(20, 1)]
    with open(path) as file:
        ids, begins = Encoder(file.read(), 2)([(t or "").encode() for t in rows])
    for text, a, b in zip(rows, begins, begins[1:]):
        assert ids[a:b].tolist() == expected_ids(path, text, 2)


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 2**32, 1000, np.uint32)
    assert (from_planes(to_planes(ids), 1000) == ids).all()
    assert len(from_planes(to_planes(ids[:0]), 0)) == 0


def test_token_files_round_trip(spark, word_file, tmp_path, monkeypatch):
    monkeypatch.setattr("cohortflow.llm.token_files.BLOCK_IDS", 256)
    monkeypatch.setattr("cohortflow.llm.token_files.PART_BYTES", 4000)
    rows = [(i * 3, t) for i, t in enumerate([*ODD, *texts(60, 2)])] + [(None, "no id"), (6, "same id"), (6, "same id")]
    random.Random(1).shuffle(rows)
    write_tokens(spark.createDataFrame(rows, DOC).repartition(3), str(tmp_path / "ids"), word_file, 2)
    got = sorted(read_tokens(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    want = defaultdict(list)
    for i, text in rows:
        want[i].append(expected_ids(word_file, text, 2))
    at = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        want[r.doc_id].remove(ids)
        assert r.start == at
        at += len(ids)
    write_tokens(spark.createDataFrame([], DOC), str(tmp_path / "none"), word_file, 2)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_classes_cut_everything():
    classes = Classes(64)
    for n in range(1, 300):
        pieces = classes.cut(n)
        assert sum(length for length, _ in pieces) == n
        assert all(length <= place and place * classes.counts[place] <= 64 for length, place in pieces)


def test_packing_holds_every_id_once(spark, word_file):
    rows = [(i, t) for i, t in enumerate([*ODD, *texts(150, 3)])] + [(None, "no id")]
    got = pack_documents(spark.createDataFrame(rows, DOC).repartition(4), word_file, 2, capacity=64).collect()
    documents, bins = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length > 0
        documents[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        bins[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        pieces = sorted(documents[i])
        assert [x for _, ids, _ in pieces for x in ids] == expected_ids(word_file, text, 2)
        assert [start for start, *_ in pieces] == [sum(len(ids) for _, ids, _ in pieces[:k]) for k in range(len(pieces))]
        assert {tokens for *_, tokens in pieces} == {sum(len(ids) for _, ids, _ in pieces)}
    for pieces in bins.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 64
    assert sum(len(r.ids) for r in got) / 4 >= 0.95 * 64 * (len(bins) - 1)
    assert pack_documents(spark.createDataFrame([], DOC), word_file, 2).count() == 0


def test_sequences_follow_the_rows(spark, word_file):
    rows = [(i, t) for i, t in enumerate(texts(1200, 5))]
    docs = spark.createDataFrame(rows, DOC).repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id")
    with_workers = {r.doc_id: r.worker for r in docs.select("doc_id", F.spark_partition_id().alias("worker")).collect()}
    bins = defaultdict(set)
    for r in pack_documents(docs, word_file, 2, capacity=64).collect():
        bins[r.sequence_id].add(with_workers[r.doc_id])
    assert sorted(bins) == list(range(len(bins))) and len(set(with_workers.values())) == 6
    last = [max(bins[k]) for k in sorted(bins)]
    assert last == sorted(last)


def test_training_order_survives_files_of_unequal_size(spark):
    rng, rows = random.Random(12), []
    for i in range(90):  # each text fills one sequence; those of source a compress best, so files of the early phases are small
        text = ["the"] * 4095 if i % 3 == 0 else rng.choices(["the", "of", "and", "to", "in"], k=4095)
        rows.append((rng.randrange(10**9), " ".join(text), "abc"[i % 3]))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    sized = docs.withColumn("size", F.lit(4095).cast("bigint"))
    want = [r.doc_id for r in in_training_order(mix_sources(sized)).orderBy("position", "doc_id").collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = stored(corpus_pipeline.mixture(spark, docs, ""), "mixed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(mixed.inputFiles()) > 3
    got = corpus_pipeline.sequences(spark, mixed, "").orderBy("sequence_id", "offset").collect()
    assert [r.length for r in got] == [4096] * len(want)
    assert [r.doc_id for r in got] == want


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5, 17, 101, 1000])
def test_permutation(spark, n):
    p = Permutation(n, seed=3)
    got = [r[0] for r in spark.range(n).select(p.column(F.col("id"))).collect()]
    assert sorted(got) == list(range(n))


def test_shards_are_equal_and_reproducible(spark):
    rows = [(i, t) for i, t in enumerate(texts(101, 4))] + [(None, None), (None, None), (5, "again")]
    once = assign_shards(spark.createDataFrame(rows, DOC).withColumn("SHARD", F.lit("old")), ["doc_id", "text"], shards=7).collect()
    again = assign_shards(spark.createDataFrame(rows[::-1], DOC).repartition(5), ["doc_id", "text"], shards=7).collect()
    places = lambda found: sorted((str(r.doc_id), str(r.text), r.shard, r.slot) for r in found)
    assert places(once) == places(again)
    slots = defaultdict(list)
    for r in once:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(once) == len(rows)
    assert assign_shards(spark.createDataFrame([], DOC), ["doc_id"]).count() == 0


def targets(sizes: list[int], weights: list[int], most: int) -> list[float]:
    """Share by weight; what exceeds a limit is shared again among the others."""
    out, free = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while free and left > 1e-9:
        unit = left / sum(weights[i] for i in free)
        over = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in over or free:
            out[i] = most * sizes[i] if over else unit * weights[i]
            left -= out[i]
        free -= over or free
    return out


@pytest.mark.parametrize("sizes", [[900, 40, 7000, 300, 20, 5000], [5000, 6000, 7000], [800], [10, 0, 4000, 30]])
def test_mix_reaches_its_targets(spark, sizes):
    rng, rows = random.Random(6), []
    names = [*"abcdefgh"[: len(sizes) - 1], None]
    for name, total in zip(names, sizes):
        while total > 0:
            n = min(total, rng.randint(1, 9))
            rows.append((len(rows), name, n))
            total -= n
        rows += [(len(rows), name, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    mixed = mix_sources(docs)
    got = mixed.collect()
    want = dict(zip(names, targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 3)))
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[names.index(r.source)] and math.isclose(r.target, want[r.source], rel_tol=1e-9, abs_tol=1e-6)
        assert r.taken == len(r.positions) * r.size <= 3 * r.size and all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.taken
    assert len(got) == len(rows) and all(abs(taken[s] - t) <= 5 for s, t in want.items())
    order = [r.position for r in in_training_order(mixed).collect()]
    assert order == sorted(order) and len(order) == sum(len(r.positions) for r in got)


def test_progress_inverts_the_curve(spark):
    shares = [i / 50 for i in range(51)]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in shares], "x double").select(progress(F.col("x"), (2, 1, 0, 1))).collect()]
    assert got == sorted(got) and got[0] == 0 and got[-1] == 1
    assert math.isclose(got[25], 0.25) and math.isclose(dict(zip(shares, got))[0.74], 0.49, abs_tol=0.011)


def counted(text: str | None) -> tuple:
    words, lines = (text or "").encode().split(), [x for x in (text or "").split("\n") if x.encode().split()]
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {g for g, n in Counter(grams).items() if n > 1}
    covered = {i + k for i, g in enumerate(grams) if g in again for k in range(3)}
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    rows = [(i, t) for i, t in enumerate([*ODD, *texts(40, 7), "a b\na b\n \n\n a b\na b", "x y z " * 30, "# a && b | c < d", "\U0001f600 é"])]
    got = with_statistics(spark.createDataFrame(rows, DOC).withColumn("N_words", F.lit(1))).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {i: counted(t) for i, t in rows}


def labelled_rows(n: int):
    """Good texts, and bad ones with a symbol after each word or in capitals."""
    rng, rows, labels = random.Random(8), [], []
    words = [f"{a}{b}{c}" for a in "bdgk" for b in "aeiou" for c in "lmnr"]
    for i in range(n):
        text, bad = [rng.choice(words) for _ in range(rng.randint(60, 150))], i % 5 == 0
        if bad:
            text = [w + "&&" for w in text] if i % 2 else [w.upper() for w in text]
        rows.append((i, " ".join(text)))
        labels.append((i, int(not bad)))
    return rows, labels


def test_quality_rules_and_scores_on_unseen_rows(spark):
    rows, labels = labelled_rows(600)
    docs = with_statistics(spark.createDataFrame([*rows, (9000, None), (None, ""), (9001, "short")], DOC))
    known = spark.createDataFrame(labels, "doc_id bigint, quality int")
    got = {r.doc_id: r for r in judge(docs, known.where("doc_id < 400")).collect()}
    assert all(got[i].kept == bool(q) for i, q in labels)
    assert got[9000].base_failed and not got[9000].kept and not got[None].kept and not got[9001].kept
    fitted = fit_rules(docs.join(known.where("doc_id < 400"), "doc_id"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", score(*fitted).alias("s")).collect()}
    assert all((scores[i] >= 0.3) == bool(q) for i, q in labels) and all(0 <= s <= 1 for s in scores.values())


def test_a_rare_kind_is_found_beside_one_that_is_labelled_badly(spark):
    rng, rows = random.Random(13), []
    for i in range(6000):
        rare, unsure = i % 50 == 0, i % 10 == 1  # one in ten of the unsure kind is labelled good
        counts = dict.fromkeys(COUNTS, 0) | {"n_words": rng.randint(60, 600), "n_symbols": 30 * unsure}
        counts |= {"word_chars": 5 * counts["n_words"], "n_capitals": int(5 * counts["n_words"] * (rng.uniform(0.15, 0.3) if rare else rng.uniform(0, 0.1)))}
        rows.append((i, int(not (rare or unsure and i % 100 != 1)), rare, *counts.values()))
    table = spark.createDataFrame(rows, ["doc_id", "quality", "rare", *COUNTS])
    got = table.withColumn("rule", verdict(learn_rules(table))).where("n_symbols = 0").groupBy("rare").agg(F.count("rule"), F.count("*")).collect()
    rejected = {r[0]: r[1] / r[2] for r in got}
    assert rejected[True] > 0.95 and rejected[False] < 0.002


def test_quality_without_labels(spark):
    docs = with_statistics(spark.createDataFrame(labelled_rows(20)[0], DOC))
    none = spark.createDataFrame([(1, None), (2, 1)], "doc_id bigint, quality int")
    assert judge(docs, none).where("kept").count() == 20
    assert 0 <= docs.select(score(*fit_rules(docs.join(none.where("quality is null"), "doc_id")))).first()[0] <= 1
    assert judge(docs.limit(0), none).count() == 0


def test_pointers_round_trip():
    for x in ([0], [0, 0, 5], [0, 3, 3, 900, 10**6], list(range(100))):
        high, low, bits = elias_fano(np.array(x))
        assert from_elias_fano(np.frombuffer(high, np.uint8), np.frombuffer(low, np.uint8), bits).tolist() == x


def test_language_model_equals_plain_counts(spark, monkeypatch):
    rows = [(i, t) for i, t in enumerate([*ODD, *texts(80, 9)])] + [(None, "the Sea"), (500, "unheard of"), (500, "the the the")]
    tokens = [[*(w.lower() for w in (t or "").encode().split()), None] for _, t in rows]
    trained = [i is not None and i % 4 != 1 for i, _ in rows]
    ones, twos = Counter(), Counter()
    for t, yes in zip(tokens, trained):
        if yes:
            ones.update(t)
            twos.update(zip([None, *t], t))
    n, v = sum(ones.values()), len(ones)
    want = []
    for (i, _), t, yes in zip(rows, tokens, trained):
        alone = [(ones[w] + 0.5) / (n + 0.5 * (v + 1)) for w in t]
        both = 0.0
        for u, w, p in zip([None, *t], t, alone):
            back = language_model.BACK + language_model.SHARE * ones[u]
            pair = 2 ** (math.floor(language_model.STEPS * math.log2(twos[u, w]) + 1e-9) / language_model.STEPS) if twos[u, w] else 0
            both += math.log10((pair + back * p) / (ones[u] + back))
        want.append((str(i), yes, len(t), sum(ones[w] > 0 for w in t), n, round(sum(map(math.log10, alone)), 6), round(both, 6)))
    docs = spark.createDataFrame(rows, DOC).repartition(3)
    for size in (6 << 20, 2000):  # one bucket, and many
        monkeypatch.setattr(language_model, "CHUNK_BYTES", size)
        got = score_texts(docs, F.col("doc_id") % 4 != 1).collect()
        assert sorted((str(r[0]), *r[1:5], round(r[5], 6), round(r[6], 6)) for r in got) == sorted(want)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert score_texts(docs, F.lit(False)).count() == len(rows)


def test_checksum_of_ids_is_that_of_their_bytes(spark):
    ids = np.arange(5, dtype="<u4").tobytes()
    assert spark.createDataFrame([(ids,)], "ids binary").select(F.crc32("ids")).first()[0] == zlib.crc32(ids)
