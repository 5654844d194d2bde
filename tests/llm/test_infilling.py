"""Texts with a moved middle against a plain version, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm.infilling import BOUND, RankIndex, cut_places, move_middles, original_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", " \n\t ", "one", " one", "one ", "a<P>b c", "<S> x", "x <M>", "<P <S", "é 日本語 テ \x85\x1f d", "\x0b\x0ca\r\nb", "a" * 5000 + " b c", "<" * 9 + " P>"]


def expected(key, text, percent=50):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def rows():
    rng = random.Random(3)
    pieces = ["a", "bc ", " ", "\n\n", "déjà", " ", "longer-word", "<", "P>", "\t"]
    made = ODD * 4 + ["".join(rng.choices(pieces, k=rng.randint(1, 300))) for _ in range(150)]
    return [(i * 3, t) for i, t in enumerate(made)] + [(None, "no id here"), (6, "again the id six"), (6, "again the id six")]


@pytest.mark.parametrize("percent", [50, 100])
def test_texts_equal_the_plain_version(spark, percent):
    docs = spark.createDataFrame(rows(), "doc_id bigint, text string").withColumn("FORM", F.lit("old")).withColumn("extra", F.col("doc_id") + 1)
    moved = move_middles(docs, percent=percent).withColumn("restored", original_text(F.col("output"), F.col("form")))
    got = moved.collect()
    assert moved.columns[:3] == ["doc_id", "text", "extra"]
    found = Counter((r.doc_id, r.text, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got)
    assert found == Counter((i, t, *expected(i, t, percent)) for i, t in rows())
    assert all(r.restored == (r.text or "") for r in got) and {r.form for r in got} == {"plain", "psm", "spm"}


def test_other_marks_and_no_rows(spark):
    docs = spark.createDataFrame([(i, f"a.b {i} (c)") for i in range(20)], "key int, body string")
    marks = ("[.]", "(?)", "\\E|")
    moved = move_middles(docs, percent=100, marks=marks, id_col="key", text_col="body")
    back = moved.select("body", "form", original_text(F.col("output"), F.col("form"), marks).alias("back")).collect()
    assert all(r.body == r.back and r.form != "plain" for r in back)
    assert move_middles(docs.limit(0), id_col="key", text_col="body").count() == 0


def test_index_finds_every_boundary():
    rng = np.random.default_rng(4)
    steps = rng.integers(1, 12, 20_000)
    steps[rng.integers(0, 20_000, 40)] = 3_000_000  # words of some megabytes
    ends = np.cumsum(steps)
    index = RankIndex(ends)
    assert (index[np.arange(len(ends))] == ends).all() and np.abs(index.residuals.astype(int)).max() <= BOUND
    assert index.lines.shape[1] < 400
    assert len(RankIndex(ends[:0])[np.empty(0, int)]) == 0


def test_very_long_text():
    text = b"word  " * 700_000 + b"x" * 2_000_000 + b" end "
    n, one, two = cut_places([b"", text, b"a b"], np.array([5, 700_001, 1]), np.array([3, 700_002, 0]))
    assert n.tolist() == [0, 700_003, 2]
    assert one.tolist() == [0, len(text) - 5, 0] and two.tolist() == [0, len(text) - 1, 1]
