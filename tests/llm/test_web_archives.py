"""Web archives: what is written comes back, in chunks and through Python's own gzip module."""

import base64
import gzip
import hashlib
import os
import tempfile
from urllib.parse import urlparse

import pytest

from casametrics.llm import web_archives

SCHEMA = "page_id long, url string, html string, digest string, first long"
LONG = "".join(f"<p>{k} é</p>\r\n\r\n" for k in range(20_000))

#: Made-up pages: null, empty, repeated and long ones, one that looks like a record, odd and missing addresses.
PAGES = [
    (7, "http://a.example/x", "same", "d", 1),
    (3, "http://a.example/ü b\r\nWARC-Type: fake", "same", "d", 1),
    (9, None, "same", "d", 1),
    (1, "http://a.example/", None, "d", 1),
    (2, "http://a.example/", "", "d", 1),
    (4, "http://b.example/", LONG, "d", 1),
    (5, "http://b.example/", "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n", "d", 1),
    (None, "http://c.example/", "without an id", "d", 1),
]


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="run-"), "archives")


def _digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("least, revisits", [(0, {7: 3, 9: 3, 2: 1}), (1, {7: 3, 9: 3}), (5, {})])
def test_pages_come_back_in_chunks(spark, least, revisits):
    path = _folder()
    web_archives.write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), path, least_bytes=least, archive_bytes=50_000)
    chunks = {}
    for row in web_archives.read_archives(spark, path, chunk_bytes=1000).collect():
        chunks.setdefault(row.record_id, []).append(row)
    assert len(chunks) == len(PAGES)
    for page_id, _, html, *_ in PAGES:
        rows = sorted(chunks[f"urn:page:{'' if page_id is None else page_id}"], key=lambda r: r.chunk)
        payload, last = b"".join(bytes(r.payload) for r in rows), rows[-1]
        assert [r.chunk for r in rows] == list(range(len(rows))) and [r.last for r in rows].index(True) == len(rows) - 1
        assert (last.payload_bytes, last.payload_digest) == (len((html or "").encode()), _digest(html))
        if page_id in revisits:
            assert (last.record_type, last.refers_to, payload) == ("revisit", f"urn:page:{revisits[page_id]}", b"")
        else:
            assert (last.record_type, last.refers_to, payload, last.intact) == ("response", None, (html or "").encode(), True)
            assert max(len(r.payload) for r in rows) <= 1000
            assert rows[0].payload_digest == base64.b32encode(hashlib.sha1(payload[:1000]).digest()).decode()


def test_archives_are_plain_gzip_and_can_be_read_unpacked(spark):
    path = _folder()
    web_archives.write_archives(spark.createDataFrame(PAGES, SCHEMA).coalesce(1), path)
    archives = [urlparse(r.archive).path for r in spark.read.parquet(f"{path}/archives").collect()]
    for archive in archives:
        whole = gzip.open(archive).read()
        assert whole.startswith(b"WARC/1.1\r\n") and whole.endswith(b"\r\n\r\n")
        with open(archive + ".warc", "wb") as out:
            out.write(whole)
        assert [r[1:] for r in web_archives.read_records(archive + ".warc")] == [r[1:] for r in web_archives.read_records(archive)]
        with open(archive + ".cut", "wb") as out:
            out.write(whole[:-100])
        with pytest.raises(ValueError):
            list(web_archives.read_records(archive + ".cut"))


def test_very_frequent_payloads_and_empty_tables(spark):
    rows = [(k, "u", "copy" if k % 3 else f"page {k // 6}", "d", 1) for k in range(300)]
    path, empty = _folder(), _folder()
    web_archives.write_archives(spark.createDataFrame(rows, SCHEMA), path)
    found = {r.record_id: r.refers_to for r in web_archives.read_archives(spark, path).collect()}
    first = {}
    for k, _, html, *_ in rows:
        assert found[f"urn:page:{k}"] == (f"urn:page:{first[html]}" if html in first else None)
        first.setdefault(html, k)
    web_archives.write_archives(spark.createDataFrame([], SCHEMA), empty)
    assert web_archives.read_archives(spark, empty).count() == 0
