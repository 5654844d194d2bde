"""From raw documents to packed training sequences, in five stages that are each written and read again.

Stages take tables of any size, also empty ones. Null and empty texts are documents without words, and
columns beside ``doc_id``, ``text``, ``source`` and ``n_chars`` pass through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import put_back, read_table, set_apart, stored, without
from cohortflow.llm.mixing import in_training_order, mix_sources
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.passages import remove_repeated_passages
from cohortflow.llm.quality_rules import judge
from cohortflow.llm.queries import END_ID, word_tokenizer
from cohortflow.llm.simhash import without_near_duplicates
from cohortflow.llm.text_statistics import with_statistics, word_count


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; the rules are learned from the labels. Texts under 50 words go, so null and empty ones too."""
    counted = stored(with_statistics(set_apart(docs, "doc_id", "text")), "statistics")
    kept = judge(counted, read_table(spark, sf_dir, "labels")).where("kept")
    return kept.select(*put_back(kept, docs.columns, "doc_id", "text"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id. All texts without words are one group, and of repeated rows one stays."""
    kept = without_near_duplicates(set_apart(docs, "doc_id", "text"), shingle=3)
    return kept.select(*put_back(kept, docs.columns, "doc_id", "text"))


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 50-word passages that stand in an earlier one. Texts that lose nothing keep their white space.

    Rows that share an id, or have none, take nothing from each other.
    """
    cut = remove_repeated_passages(set_apart(docs, "doc_id", "text"), window=50)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text)
    return cut.select(*put_back(cut, docs.columns, "doc_id", "text")).withColumns({"n_chars": F.char_length("text").cast("bigint")} if "n_chars" in docs.columns else {})


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every copy that the training run takes, with the ``position`` at which it takes it, which replaces a column of that name.

    Documents without words are never taken. Those without a source are a source of their own.
    """
    docs = without(docs, "position")
    sized = set_apart(docs, "doc_id", "text", "source").withColumn("size", word_count(F.col("text")))
    taken = in_training_order(mix_sources(sized))
    return taken.select(*put_back(taken, docs.columns, "doc_id", "text", "source"), "position")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 token ids, which follow the training order.

    Files are read in any order, so the rows are sorted by their position again.
    """
    ordered = docs.repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
    pieces = pack_documents(ordered, word_tokenizer(), END_ID, capacity=4096)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [("quality rules", quality), ("near-duplicates", near_copies), ("repeated passages", passages), ("source mix", mixture), ("packing", sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
