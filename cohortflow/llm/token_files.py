"""Token ids on disk: blocks of ids as compressed byte planes, with an index of the documents."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortflow.llm.common import text_bytes
from cohortflow.llm.tokens import encoder
from cohortflow.llm.words import blocks, texts_of

#: Ids in one block.
BLOCK_IDS = 1 << 16
#: Bytes of text in one part of the files.
PART_BYTES = 8 << 20
#: Texts that are encoded together.
TOGETHER = 4 << 20

CHUNKS = "part int, block int, n_ids int, planes array<binary>, doc_ids array<bigint>, doc_sizes array<bigint>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The lowest bytes of all ids, then the next ones, and so on, each compressed. Upper planes shrink to almost nothing."""
    pack = zstandard.ZstdCompressor(level=3).compress
    return [pack(plane.tobytes()) for plane in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids given to ``to_planes``."""
    read = zstandard.ZstdDecompressor().decompress
    out = np.empty((n, 4), np.uint8)
    for i, plane in enumerate(planes):
        out[:, i] = np.frombuffer(read(plane, max_output_size=n), np.uint8)
    return out.view("<u4").ravel()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write their ids, in the order of the document ids, to the new folder ``path``.

    ``tokenizer`` is the path of a tokenizer's JSON file. Every document ends with ``end_id``;
    null and empty texts have nothing else. Null ids come first, and rows that share an id
    follow each other in any order.

    The folder is a Parquet table with one row for each block of BLOCK_IDS ids: its byte planes
    and the ids and sizes of the documents that begin in it. Parts follow the document ids, and
    blocks count up within a part.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("tie"))
    parts = text_bytes(docs, text_col) // PART_BYTES + 1
    rows = rows.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        encode = encoder(model.value, end_id)
        held, doc_ids, at = np.empty(0, np.uint32), [], []  # ids not written yet, the documents that begin there, and where

        def chunk(size: int) -> pa.RecordBatch:
            nonlocal held, doc_ids, at, block
            n = sum(x < size for x, _ in at)
            row = {"part": part, "block": block, "n_ids": size, "planes": to_planes(held[:size]), "doc_ids": doc_ids[:n], "doc_sizes": [s for _, s in at[:n]]}
            held, doc_ids, at, block = held[size:], doc_ids[n:], [(x - size, s) for x, s in at[n:]], block + 1
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            texts, keys = texts_of(batch.column(1)), batch.column(0).to_pylist()
            for a, b in blocks(texts, TOGETHER):
                ids, begins = encode(texts[a:b])
                at += zip((begins[:-1] + len(held)).tolist(), np.diff(begins).tolist())
                held, doc_ids = np.concatenate([held, ids]), doc_ids + keys[a:b]
                while len(held) >= BLOCK_IDS:
                    yield chunk(BLOCK_IDS)
        if len(held):
            yield chunk(len(held))

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int32()), ("planes", pa.list_(pa.binary())),
                        ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int64()))])
    rows.select("doc_id", "text").mapInArrow(chunks, CHUNKS).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (4 bytes each, lowest first) of every document in ``path``."""
    stored = spark.read.schema(CHUNKS).parquet(path)
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row for each part
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("first"))

    def documents(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        ids = np.concatenate([from_planes(p, n) for p, n in zip(rows["planes"].to_pylist(), rows["n_ids"].to_pylist())])
        sizes = rows["doc_sizes"].combine_chunks().flatten().to_numpy()
        starts = np.concatenate([[0], np.cumsum(sizes)])
        data = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(starts * 4), pa.py_buffer(ids)])
        return pa.table({"doc_id": rows["doc_ids"].combine_chunks().flatten(), "start": rows["first"][0].as_py() + starts[:-1], "ids": data.cast(pa.binary())})

    # The join deals compressed blocks by part, as the groups need them, so ids aren't shuffled again.
    return stored.join(firsts, "part").groupBy("part").applyInArrow(documents, "doc_id bigint, start bigint, ids binary")
