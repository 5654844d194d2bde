"""Jobs over a folder of tables: each applies one corpus operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.centroids import cluster_vectors, with_inertia
from cohortflow.llm.common import read_table, stored
from cohortflow.llm.infilling import move_middles, original_text
from cohortflow.llm.language_model import score_texts
from cohortflow.llm.mixing import mix_sources
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.passages import remove_repeated_passages
from cohortflow.llm.quality_model import fit_rules, score
from cohortflow.llm.quality_rules import judge
from cohortflow.llm.sharding import assign_shards
from cohortflow.llm.simhash import near_duplicates
from cohortflow.llm.text_statistics import COUNTS, with_statistics, word_count
from cohortflow.llm.token_files import read_tokens, write_tokens
from cohortflow.llm.vectors import near_vectors
from cohortflow.llm.warc import read_archives, write_archives
from cohortflow.sinks.storage import new_run_dir

#: Id that ends every document in the token files and sequences.
END_ID = 2


def word_tokenizer() -> str:
    """Path of the tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(key: str = "doc_id") -> Column:
    """A document's fold, 0 to 4."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What 50-word passages of earlier documents leave of each document, as a digest of the kept text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs, window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training run takes from each document, sorted by when it takes the first."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(docs).withColumn("position", F.get("positions", F.lit(0)))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "position").orderBy("position", "doc_id")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3)


def vector_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings by cosine."""
    return near_vectors(read_table(spark, data_dir, "embeddings"), least=0.9)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that is trained on four folds of five."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = stored(with_statistics(docs).select("doc_id", *COUNTS), "statistics")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    fitted = fit_rules(counted.join(labels, "doc_id").where(fold() != 0))
    scored = counted.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), score(*fitted).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts they look at."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = stored(with_statistics(docs).select("doc_id", *COUNTS), "statistics")
    judged = judge(counted, read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents, read the files back, and return each document's place and checksum."""
    path = new_run_dir(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), path, word_tokenizer(), END_ID)
    read = read_tokens(spark, path)
    return read.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a language model that is trained on four folds of five."""
    scored = score_texts(read_table(spark, data_dir, "documents"), fold() != 1)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of all documents lie in training sequences of 4096 tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible shuffle of all documents into 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(docs, ["doc_id", "text_crc32", "size"], shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def moved_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of all documents in fill-in-the-middle form, as digests of the new texts and of those restored from them."""
    moved = move_middles(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = original_text(F.col("output"), F.col("form"))
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read those back, and return each page's payload size, digest and record type."""
    path = new_run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings in 16 clusters, with the distances to their centroids."""
    clustered = with_inertia(cluster_vectors(read_table(spark, data_dir, "embeddings")))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
