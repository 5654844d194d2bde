"""Web archives (WARC, one gzip member for each record): writing pages, and reading archives of any size in parts."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import stored

#: An archive is closed when it has grown to so many bytes.
ARCHIVE_BYTES = 1 << 30
#: Bytes of an archive that one task reads.
RANGE_BYTES = 64 << 20
#: Bytes that are read from storage at once, and that are decompressed at once.
READ_BYTES, STEP_BYTES = 1 << 20, 1 << 14
#: Payload bytes that a reader holds before it passes them on.
HELD_BYTES = 4 << 20
#: Copies are found by a broadcast table of the largest groups, of which there can't be more than this.
LARGE_GROUPS = 100_000

GZIP_MAGIC = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "<urn:page:{}>"
INDEX = "path string, bytes bigint, records bigint"
RECORDS = "record_id string, record_type string, url string, refers_to string, payload binary, stated_bytes bigint, stated_digest string"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def with_originals(pages: DataFrame, least: int = 1000) -> DataFrame:
    """``pages`` (page_id, url, payload) with ``original``: the largest id that has the same payload, null for that page itself.

    Payloads under ``least`` bytes have no originals, nor do groups without any id. If rows share
    the largest id, all of them are originals.
    """
    keyed = pages.withColumn("digest", F.when(F.octet_length("payload") >= least, F.sha1("payload")))
    groups = keyed.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    copies = stored(groups.where("n > 1 and original is not null"), "page_copies")
    limit = (copies.agg(F.sum("n")).first()[0] or 0) / LARGE_GROUPS  # fewer than LARGE_GROUPS groups are larger than that
    large = copies.where(F.col("n") > limit).select("digest", F.col("original").alias("_large"))
    small = copies.where(F.col("n") <= limit).select(F.col("digest").alias("_key"), F.col("original").alias("_small"))
    found = keyed.join(F.broadcast(large), "digest", "left")
    alone = F.concat(F.lit("-"), F.monotonically_increasing_id().cast("string"))  # spreads the rows that look for nothing
    found = found.withColumn("_key", F.when(F.col("_large").isNull() & F.col("digest").isNotNull(), F.col("digest")).otherwise(alone))
    original = F.coalesce("_large", "_small")
    return found.join(small, "_key", "left").select("page_id", "url", "payload", F.when(original != F.coalesce("page_id", original - 1), original).alias("original"))


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit without payload if the page has an original."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    name = lambda i: PAGE_ID.format("" if i is None else i)
    fields = {
        "WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": name(page_id), "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if original is None else name(original), "WARC-Profile": None if original is None else SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v not in (None, "")), "\r\n"])
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, path: str, least: int = 1000, date: dt.datetime | None = None,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for every page to archives in the new folder ``path``, and an index of the archives.

    Of pages with the same payload of ``least`` bytes or more, the one with the largest id is
    stored; the others refer to it. Null pages are empty, null and empty addresses are left out,
    and white space in an address is escaped. A null id is written as an empty one.

    A task that is lost leaves files behind that the index doesn't name; readers go by the index.
    """
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = opened(f"{path}/archives")
        files.create_dir(folder)
        out, written = None, []

        def close() -> None:
            out.close()
            written[-1]["bytes"] = files.get_file_info(f"{folder}/{written[-1]['path']}").size

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out is not None:
                        close()
                    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{folder}/{name}", compression=None)  # records are compressed one by one
                    written.append({"path": name, "records": 0})
                out.write(record(*row, date))
                written[-1]["records"] += 1
        if out is not None:
            close()
            yield pa.RecordBatch.from_pylist(written, pa.schema([("path", pa.string()), ("bytes", pa.int64()), ("records", pa.int64())]))

    with_originals(rows, least).mapInArrow(archives, INDEX).write.parquet(f"{path}/index")


class Archive:
    """Reads a stored file from any offset, with one block in memory."""

    def __init__(self, path: str):
        files, name = opened(path)
        self.file, self.number, self.block = files.open_input_file(name), -1, b""

    def piece(self, at: int, most: int = READ_BYTES) -> bytes:
        """Up to ``most`` bytes from ``at`` on; none at the end."""
        number, within = divmod(at, READ_BYTES)
        if number != self.number:
            self.number, self.block = number, self.file.read_at(READ_BYTES, number * READ_BYTES)
        return self.block[within : within + most]

    def next_magic(self, at: int, end: int) -> int | None:
        """Where the first gzip magic begins that lies in [at, end)."""
        while at < end:
            piece = self.piece(at)
            if not piece:
                return None
            found = (piece + self.piece(at + len(piece), 2)).find(GZIP_MAGIC)
            if found >= 0:
                return at + found if at + found < end else None
            at += len(piece)
        return None

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The record in the gzip member at ``at``, and where the member ends; None if no record begins there."""
        unpack, start, parts = zlib.decompressobj(31), at, [b""]
        try:
            while not unpack.eof and (piece := self.piece(at, STEP_BYTES)):
                parts.append(unpack.decompress(piece))
                at += len(piece)
                if len(parts[0]) < 7:
                    parts = [b"".join(parts)]
                    if not parts[0].startswith(b"WARC/1."[: len(parts[0])]):
                        return None
        except zlib.error:
            if len(parts[0]) < 7:
                return None
            raise ValueError(f"the archive is damaged in the record at byte {start}")
        if len(parts[0]) < 7:
            return None
        if not unpack.eof:
            raise ValueError(f"the archive ends within the record at byte {start}")
        return b"".join(parts), at - len(unpack.unused_data)

    def records(self, begin: int, end: int) -> Iterator[bytes]:
        """Every record whose member begins in [begin, end)."""
        at = self.next_magic(begin, end)
        while at is not None:
            found = self.member(at)
            if found:
                yield found[0]
            at = self.next_magic(found[1] if found else at + 1, end)


def fields_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parsed(record: bytes) -> dict:
    """The columns of RECORDS. HTTP headers don't belong to a payload; revisits have none, but state its size and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = fields_of(head)
    payload, stated = rest[: int(fields["content-length"])], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = fields_of(http).get("content-length")
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "")
    if digest.startswith("sha1:"):
        digest = digest.removeprefix("sha1:")
        digest = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()
    return {"record_id": fields.get("warc-record-id"), "record_type": kind, "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "payload": None if kind == "revisit" else payload, "stated_bytes": int(stated) if stated else None, "stated_digest": digest or None}


def read_records(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives that ``archives`` lists by ``path`` and ``bytes``.

    A task gets a range of bytes, looks for gzip members that begin with a record in it, and reads
    those to their ends, even beyond the range. So archives of any size are read by many tasks.

    ``payload`` is null for revisits. ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) are
    computed from the payload where there is one, and else as the record states them.
    """
    ranges = archives.select("path", F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes))).alias("begin"))
    tasks = max(1, ranges.count())
    schema = pa.schema([(c, {"payload": pa.binary(), "stated_bytes": pa.int64()}.get(c, pa.string())) for c in re.findall(r"(\w+) \w+", RECORDS)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, begin in zip(*(column.to_pylist() for column in batch.columns)):
                held, size = [], 0
                for found in Archive(path).records(begin, begin + range_bytes):
                    held.append(parsed(found))
                    size += len(found)
                    if size >= HELD_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    records = ranges.repartition(tasks).mapInArrow(read, RECORDS)
    return records.select("record_id", "record_type", "url", "refers_to", "payload",
                          F.coalesce(F.octet_length("payload").cast("bigint"), "stated_bytes").alias("payload_bytes"),
                          F.coalesce(F.sha1("payload"), "stated_digest").alias("payload_digest"))


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The pages that ``write_archives`` wrote to ``path``: ``read_records`` with ``page_id``, and ``refers_to`` as an id."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    number = lambda c: F.try_to_number(F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1), F.lit("S9999999999999999999")).cast("bigint")
    found = read_records(index.select(F.concat(F.lit(f"{path}/archives/"), "path").alias("path"), "bytes"), range_bytes)
    return found.withColumn("refers_to", number("refers_to")).select(number("record_id").alias("page_id"), "*").drop("record_id")
