"""Counts over a text's characters, words and lines, as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import without

#: Characters that separate words, besides the space.
BLANKS = "\t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals", "n_digits", "n_marks"]


def words_of(text: Column) -> Column:
    """All words of a text, none for null."""
    spaced = reduce(lambda t, blank: F.replace(t, F.lit(blank), F.lit(" ")), BLANKS, F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("bigint")


def _number_of(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, characters, ""))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts in COUNTS, which replace columns of these names; null counts as empty.

    n_dup_lines: lines with a word that equal an earlier line. n_repeat_words: words in three-word
    windows that the text holds twice or more.
    """
    docs = without(docs, *COUNTS, "_text", "_words", "_grams", "_sorted")
    rows = docs.withColumn("_text", F.coalesce(F.col(f"`{text}`"), F.lit(""))).withColumn("_words", words_of(F.col("_text")))
    n = F.size("_words")
    near = lambda i: F.xxhash64(*(F.get(F.col("_words"), i + k) for k in range(3)))
    rows = rows.withColumn("_grams", F.when(n > 2, F.transform(F.sequence(F.lit(0), n - 3), near)).otherwise(F.array().cast("array<bigint>")))
    repeated = F.size(F.array_distinct("_grams")) < F.size("_grams")
    rows = rows.withColumn("_sorted", F.when(repeated, F.array_sort(F.transform("_grams", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))))
    pairs = F.zip_with("_sorted", F.slice("_sorted", 2, F.greatest(F.size("_sorted"), F.lit(1))), lambda a, b: F.when(a["x"] == b["x"], F.array(a["i"], b["i"])))
    windows = F.flatten(F.filter(pairs, lambda x: x.isNotNull()))
    covered = F.size(F.array_distinct(F.flatten(F.transform(windows, lambda i: F.array(i, i + 1, i + 2)))))
    t = F.col("_text")
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": n, "word_chars": F.char_length(F.regexp_replace(t, r"[\x20\x09-\x0D]+", "")), "n_symbols": _number_of(t, "[#*$%&|<>]+"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)), "n_repeat_words": F.when(F.col("_sorted").isNotNull(), covered).otherwise(0),
        "n_lines": F.size(lines), "n_distinct": F.size(F.array_distinct("_words")), "n_capitals": _number_of(t, r"\p{Lu}+"),
        "n_digits": _number_of(t, "[0-9]+"), "n_marks": _number_of(t, "[!?.,;:]+")}
    return rows.select(*(f"`{c}`" for c in docs.columns), *(c.cast("bigint").alias(name) for name, c in counts.items()))


def features() -> dict[str, Column]:
    """Ratios of the counts; the same for texts of any length, 0 where there are no words."""
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    return {
        "words": F.col("n_words").cast("double"), "word_length": share("word_chars", "n_words"), "symbols": share("n_symbols", "n_words"),
        "duplicate_lines": share("n_dup_lines", "n_lines"), "repeated_words": share("n_repeat_words", "n_words"), "distinct_words": share("n_distinct", "n_words"),
        "capitals": share("n_capitals", "word_chars"), "digits": share("n_digits", "word_chars"), "marks": share("n_marks", "n_words")}
