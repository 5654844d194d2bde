"""Fill-in-the-middle texts: the middle of a text moves to its end, so that a model learns to fill gaps."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.common import without
from cohortflow.llm.words import blocks, texts_of

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Boundaries that one line covers at most, and how far a line may miss one; the miss fits in a byte.
SPAN, BOUND = 1024, 127


class RankIndex:
    """Finds the n-th boundary of a text without keeping all of them as whole offsets.

    Lines predict an offset from its rank, and a one-byte residual corrects it. A line that misses
    some boundary by more than BOUND is halved, until all are near enough; two points always are.
    """

    def __init__(self, ends: np.ndarray):
        self.residuals, lines = np.zeros(len(ends), np.int8), []
        first = np.arange(0, len(ends), SPAN)
        last = np.minimum(first + SPAN, len(ends)) - 1
        while len(first):
            size = last - first + 1
            begins = np.cumsum(size) - size
            rank = np.repeat(first - begins, size) + np.arange(size.sum())
            found = np.stack([first, ends[first], ends[last] - ends[first], np.maximum(last - first, 1)])
            miss = ends[rank] - self._predicted(np.repeat(found, size, axis=1), rank)
            near = np.maximum.reduceat(np.abs(miss), begins) <= BOUND
            fits = np.repeat(near, size)
            self.residuals[rank[fits]] = miss[fits]
            lines.append(found[:, near])
            first, last = first[~near], last[~near]
            middle = (first + last) // 2
            first, last = np.concatenate([first, middle + 1]), np.concatenate([middle, last])
        self.lines = np.concatenate(lines, axis=1) if lines else np.zeros((4, 0), np.int64)
        self.lines = self.lines[:, np.argsort(self.lines[0])]

    @staticmethod
    def _predicted(line: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The offset on each rank's line, which is given by its first rank and offset, its rise and its run."""
        return line[1] + (rank - line[0]) * line[2] // line[3]

    def __getitem__(self, rank: np.ndarray) -> np.ndarray:
        """Exact offsets of the boundaries with these ranks."""
        line = self.lines[:, np.searchsorted(self.lines[0], rank, "right") - 1]
        return self._predicted(line, rank) + self.residuals[rank]


def unit_ends(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the units of the joined texts end, how many each text has, and where each text begins (one more at the end).

    A unit is a word with the white space before it; white space at the end of a text is one more.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum([0, *map(len, texts)])
    inside = (data != 32) & (data - np.uint8(9) > 4)
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    end[begins[1:][np.diff(begins) > 0] - 1] = True
    ends = np.flatnonzero(end) + 1
    return ends, np.diff(np.searchsorted(ends, begins, "right")), begins


def cut_places(texts: list[bytes], one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of units of each text, and the bytes before its first and its second cut.

    The cuts come after ``one`` and ``two`` units, taken modulo the possible places, in ascending order.
    """
    ends, n, begins = unit_ends(texts)
    index, before = RankIndex(ends), np.cumsum(n) - n
    one, two = one % (n + 1), two % (n + 1)
    places = []
    for units in (np.minimum(one, two), np.maximum(one, two)):
        place, some = np.zeros(len(texts), np.int64), units > 0
        place[some] = index[(before + units - 1)[some]] - begins[:-1][some]
        places.append(place)
    return n, *places


@F.arrow_udf(T.StructType().add("n", T.LongType()).add("one", T.IntegerType()).add("two", T.IntegerType()))
def _cuts(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    texts, one, two = texts_of(text), one.to_numpy(), two.to_numpy()
    parts = [cut_places(texts[a:b], one[a:b], two[a:b]) for a, b in blocks(texts)]
    n, first, second = (np.concatenate(p) for p in zip(*parts)) if parts else (np.empty(0, np.int64),) * 3
    return pa.StructArray.from_arrays([pa.array(n), pa.array(first, pa.int32()), pa.array(second, pa.int32())], ["n", "one", "two"])


def draws(key: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 that depend on the seed and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)]


def move_middles(docs: DataFrame, percent: int = 50, suffix_first: int = 80, seed: int = 42, marks: tuple[str, str, str] = MARKS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, which replace columns of these names.

    Two cuts between units part a text in a prefix, a middle and a suffix, any of which may be
    empty. ``percent`` of the texts get a new order: in the form 'psm' prefix, suffix, middle, and
    in the form 'spm', which ``suffix_first`` percent of them take, suffix, prefix, middle. A mark
    stands before each part. All other texts are 'plain' and stay as they are, and so do those
    that are empty or null or hold a mark; they have no character counts.

    The seed and the id decide everything, so reruns agree and rows that share an id are cut alike.
    A null id counts as an empty one.
    """
    docs = without(docs, "n_units", "form", "prefix_chars", "middle_chars", "output", "_text", "_cut")
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    one, two, chance, order = draws(F.col(f"`{id_col}`"), seed)
    marked = F.contains(text, F.lit(marks[0])) | F.contains(text, F.lit(marks[1])) | F.contains(text, F.lit(marks[2]))
    form = F.when((text == "") | marked | (chance % 100 >= percent), "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("*", text.cast("binary").alias("_text"), form.alias("form"), _cuts(text, one, two).alias("_cut"))
    first, second, whole = F.col("_cut.one"), F.col("_cut.two"), F.col("_text")
    prefix, middle = F.substring(whole, F.lit(1), first).cast("string"), F.substring(whole, first + 1, second - first).cast("string")
    suffix = F.substring(whole, second + 1, F.octet_length(whole)).cast("string")
    p, s, m = map(F.lit, marks)
    output = (F.when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .when(F.col("form") == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(whole.cast("string")))
    moved = F.col("form") != "plain"
    return rows.select(*(f"`{c}`" for c in docs.columns), F.col("_cut.n").alias("n_units"), "form",
                       F.when(moved, F.char_length(prefix)).cast("bigint").alias("prefix_chars"),
                       F.when(moved, F.char_length(middle)).cast("bigint").alias("middle_chars"), output.alias("output"))


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``move_middles`` was given, from its output and form alone."""
    part = F.split(output, "|".join(map(re.escape, marks)))
    one, two, middle = part[1], part[2], part[3]
    return F.when(form == "psm", F.concat(one, middle, two)).when(form == "spm", F.concat(two, middle, one)).otherwise(output)
