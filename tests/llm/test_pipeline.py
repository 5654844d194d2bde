"""Each stage of the corpus pipeline on documents made up for the test, with columns named like the stages' own."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from cohortflow.llm.common import stored

OWN = ["kept", "rule", "n_words", "base_failed", "removed", "kept_text", "size", "taken", "target", "_id", "_hash", "Source_Size", "a.b"]


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    shared = words(rng, 60)
    good = [words(rng, 90) for _ in range(60)]
    texts = [*good, good[0], good[1].upper(), f"{good[2]}  {shared}", f"{shared}\n{good[3]}", "too short", None, "", words(rng, 100) + " long" * 300_000]
    texts[63] = texts[63].replace("a", "ä")
    rows = [(i, t, "en", [None, "web", "books"][i % 3], len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for c in OWN:
        docs = docs.withColumn(c, F.concat(F.lit(c), F.col("doc_id").cast("string")))
    folder = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(65)], "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder, spark.read.parquet(os.path.join(folder, "documents.parquet"))


@pytest.mark.parametrize("stage, gone", [(P.quality, {64, 65, 66, 67}), (P.near_copies, {60, 61, 66}), (P.passages, set()), (P.mixture, None)])
def test_stages_keep_what_they_should(spark, corpus, stage, gone):
    folder, docs = corpus
    out = stored(stage(spark, docs, folder), "stage")
    rows = out.collect()
    assert out.columns == docs.columns + (["position"] if stage is P.mixture else [])
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in OWN)
    if gone is not None:
        assert sorted(r.doc_id for r in rows) == sorted(set(range(68)) - gone)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_all_stages(spark, corpus):
    pieces = P.run(spark, corpus[0]).collect()
    assert pieces and max(r.offset + r.length for r in pieces) <= 4096
    assert {r.doc_id for r in pieces} <= set(range(64)) - {60, 61}
