"""Archives of pages that the tests make up: round trips, copies, and reading in small ranges."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import warc
from cohortflow.llm.warc import Archive, read_archives, read_records, write_archives
from cohortflow.sinks.storage import new_run_dir

PAGE = "page_id bigint, url string, html string"


def expected(rows, least=1000):
    largest = {}
    for i, _, html in rows:
        if len((html or "").encode()) >= least and i is not None:
            largest[html] = max(largest.get(html, i), i)
    out = []
    for i, _, html in rows:
        data, first = (html or "").encode(), largest.get(html)
        again = first is not None and first != i
        out.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", first if again else None))
    return Counter(out)


def pages():
    rng = random.Random(2)
    long, other = "<p>é日本</p>" * 200, "".join(rng.choices("abc <>\r\n", k=5000))
    rows = [(i, f"https://a.example/{i}", rng.choice([None, "", "short", long, other, other + str(i), "\r\n\r\nWARC/1.1\r\n" * 90])) for i in range(120)]
    rows += [(500, None, long), (500, "", long), (-3, "https://b.example/ä b\r\nX: y", other), (None, "u", other), (None, None, None)]
    return rows + [(900 + i, "u", "x" * 999 + "y" * i) for i in (0, 0, 1, 1)] + [(1000, "u", "z" * 3_000_000), (1001, "u", "z" * 3_000_000)]


@pytest.mark.parametrize("range_bytes, groups", [(700, 100_000), (64 << 20, 1)])
def test_pages_come_back(spark, monkeypatch, range_bytes, groups):
    monkeypatch.setattr(warc, "LARGE_GROUPS", groups)
    path = new_run_dir(spark, "test_archives")
    table = spark.createDataFrame(pages(), PAGE).withColumn("digest", F.lit("mine")).withColumn("payload", F.lit(1))
    write_archives(table.repartition(3), path)
    read = read_archives(spark, path, range_bytes).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload", "url").collect()
    assert Counter(tuple(r)[:5] for r in read) == expected(pages())
    html = {hashlib.sha1((h or "").encode()).hexdigest(): (h or "").encode() for _, _, h in pages()}
    assert all(r.payload == (None if r.record_type == "revisit" else html[r.payload_digest]) for r in read)
    assert {r.url for r in read if r.page_id == -3} == {"https://b.example/ä%20b%0D%0AX:%20y"}


def test_no_pages(spark):
    path = new_run_dir(spark, "test_archives")
    write_archives(spark.createDataFrame([], PAGE), path)
    assert read_archives(spark, path).count() == 0


def made_up(kind: str, block: bytes, *more: str) -> bytes:
    return "\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", *more, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def test_ranges_own_what_begins_in_them(spark, tmp_path):
    """Stored bytes that look like gzip members, even whole ones, are not taken for records."""
    fakes = [warc.GZIP_MAGIC + b"\x00 no member", gzip.compress(b"not a record"), gzip.compress(b""), gzip.compress(b"WAR")]
    records = [made_up("resource", b"%d" % i + os.urandom(i * 9) + fakes[i % 4], "Content-Type: text/plain") for i in range(40)]
    data = b"".join(gzip.compress(r, compresslevel=0 if i % 2 else 9) for i, r in enumerate(records))
    file = tmp_path / "made up.warc.gz"
    file.write_bytes(data)
    for size in (50, 333, 5000, len(data)):
        archive = Archive(f"file:{file}")
        assert [x for a in range(0, len(data), size) for x in archive.records(a, a + size)] == records
    listed = spark.createDataFrame([(str(file), len(data))], "path string, bytes bigint")
    assert {r.payload for r in read_records(listed, 1000).collect()} == {r.partition(b"\r\n\r\n")[2][:-4] for r in records}


def test_damage_is_reported(tmp_path):
    file = tmp_path / "cut.warc.gz"
    whole = gzip.compress(made_up("resource", os.urandom(50_000)))
    file.write_bytes(whole[:-20_000])
    with pytest.raises(ValueError, match="ends within"):
        list(Archive(str(file)).records(0, 10))
