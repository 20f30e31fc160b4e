"""Web archives (WARC files) written from a table of pages and read as a table of payload chunks.

A payload that repeats is stored once: later records refer to the first page that
has it. Each task writes its own archives, in which every record is a gzip member,
and only the finished ones enter the list that Spark commits, so a lost executor
leaves no half archive behind in it.

Reading streams an archive. A payload becomes as many rows as it has chunks, each
with the record's id, the chunk's number, and the size and digest of the payload up
to it. The last chunk's digest is the payload's, so no step ever holds a whole one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casametrics.session import materialize

CHUNK_BYTES = 1 << 20
#: A task goes on in a new archive once one has so many bytes.
ARCHIVE_BYTES = 1 << 30
#: Payloads on more than one in so many of the repeated pages are broadcast; there can't be more than this number of them.
FREQUENT_SHARE = 1000
#: Rows are passed on once their payloads have so many bytes, or there are so many rows.
BATCH_BYTES, BATCH_ROWS = 4 << 20, 4096

ARCHIVES = "archive string, records long, archive_bytes long"
CHUNKS = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string, "
    "chunk long, payload binary, payload_bytes long, payload_digest string, last boolean, intact boolean"
)
_KINDS = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]


def _names(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


def _with_first_pages(pages: DataFrame, least_bytes: int) -> DataFrame:
    """page_id, url, payload, digest and first: the smallest page_id with that payload, null for a payload of its own."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("binary"), F.expr("X''")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    repeated = materialize(repeated.where("copies > 1"))
    copies = repeated.agg(F.sum("copies")).first()[0] or 0
    # Pages with the most frequent payloads get random keys in the join, so that no task gathers all copies of one.
    frequent = repeated.where(F.col("copies") * FREQUENT_SHARE > copies).select("digest", F.col("first").alias("frequent_first"), F.lit(True).alias("frequent"))
    rows = rows.join(F.broadcast(frequent), "digest", "left")
    rows = rows.withColumn("key", F.expr("if(frequent, concat('page ', xxhash64(page_id, url)), digest)"))
    others = repeated.select(F.col("digest").alias("key"), "first")
    return rows.join(others, "key", "left").select("page_id", "url", "payload", "digest", F.coalesce("frequent_first", "first").alias("first"))


def _record(page_id: int | None, url: str | None, digest: str, size: int, first: int | None, revisit: bool, date: str) -> bytes:
    """The record up to its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    name = f"urn:page:{'' if page_id is None else page_id}"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) if url else name,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else size),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{'' if first is None else first}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write every row of ``pages`` (page_id, url, html) as a record into archives in the new folder ``path``.

    ``path`` is a URI or a folder that all executors reach; ``path/archives`` lists
    the archives. The payload is the html in UTF-8 (null: empty). Of the pages with
    equal payloads of ``least_bytes`` or more, the one with the smallest page_id is
    a ``response`` (so are rows that repeat its id), and the others ``revisit`` it
    without a payload; all smaller payloads are responses. A null page_id comes
    after all others, and a null url is replaced by the record's id. Other columns
    are ignored; an empty table gives an empty list of archives.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = FileSystem.from_uri(path)
        name, number, out, records = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}", 0, None, 0

        def finished() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            row = [f"{path}/{name}-{number}.warc.gz", records, size]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], _names(ARCHIVES))

        for batch in batches:
            payloads, rest = batch.column("payload"), batch.drop_columns("payload").to_pylist()
            for k, row in enumerate(rest):
                if out is None:
                    files.create_dir(folder, recursive=True)
                    out, records = files.open_output_stream(f"{folder}/{name}-{number}.warc.gz", compression=None), 0
                payload = memoryview(payloads[k].as_buffer())
                revisit = row["shared"] and row["page_id"] != row["first"]
                member = zlib.compressobj(wbits=31)
                out.write(member.compress(_record(row["page_id"], row["url"], row["digest"], len(payload), row["first"], revisit, date)))
                for at in range(0, 0 if revisit else len(payload), CHUNK_BYTES):
                    out.write(member.compress(payload[at : at + CHUNK_BYTES]))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                records += 1
                if out.tell() >= archive_bytes:
                    yield finished()
                    out, number = None, number + 1
        if out is not None:
            yield finished()

    rows = _with_first_pages(pages, least_bytes).withColumn("shared", F.col("first").isNotNull())
    rows.mapInArrow(write, ARCHIVES).write.parquet(f"{path}/archives")


def _fields(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """The header fields up to the next empty line, by lower-case name, and their bytes."""
    fields, size, name = {}, 0, ""
    while line := stream.readline():
        size += len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t":  # a folded line goes on with the field before it
            fields[name] = f"{fields.get(name, '')} {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields, size


def read_records(archive: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The chunks (columns of ``CHUNKS``) of all records of one archive, compressed or not, in order."""
    files, path = FileSystem.from_uri(archive)
    with io.BufferedReader(files.open_input_stream(path, compression=None)) as source:
        stream = gzip.GzipFile(fileobj=source) if source.peek(2)[:2] == b"\x1f\x8b" else source
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{archive}: no record where one should begin")
            fields, _ = _fields(stream)
            left, http = int(fields["content-length"]), {}
            if fields.get("content-type", "").startswith("application/http") and left:
                status = stream.readline()
                http, size = _fields(stream)
                left -= len(status) + size
            declared = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            uris = [fields[x].strip("<>") if x in fields else None for x in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")]
            if uris[1] == "revisit":
                stream.read(max(left, 0))
                yield archive, *uris, 0, b"", int(http.get("content-length") or 0), declared, True, None
                continue
            digest, done, chunk = hashlib.sha1(), 0, 0
            while chunk == 0 or left > 0:
                payload = stream.read(min(chunk_bytes, left)) if left > 0 else b""
                if left > 0 and not payload:
                    raise ValueError(f"{archive}: {uris[0]} ends early")
                digest.update(payload)
                done, left = done + len(payload), left - len(payload)
                so_far = base64.b32encode(digest.digest()).decode()
                yield archive, *uris, chunk, payload, done, so_far, left <= 0, so_far == declared if declared and left <= 0 else None
                chunk += 1


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payloads of all archives that ``path/archives`` lists, in chunks of at most ``chunk_bytes``.

    One row per record and chunk (from 0). ``payload_bytes`` and ``payload_digest``
    (base32 SHA-1) cover the payload up to and with this chunk, so where ``last``
    holds, they are the whole payload's; ``intact`` then tells whether the digest is
    the one that the record declares. An empty payload has one empty chunk. A revisit
    too, with the size and digest that it declares for the payload it refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def held() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[] for _ in _KINDS]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, _KINDS, strict=True)], _names(CHUNKS))

        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                for row in read_records(archive, chunk_bytes):
                    rows.append(row)
                    size += len(row[6])
                    if size >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                        yield held()
                        rows, size = [], 0
        yield held()

    archives = spark.read.schema(ARCHIVES).parquet(f"{path}/archives").select("archive")
    # One archive a task.
    return archives.repartitionByRange(max(archives.count(), 1), "archive").mapInArrow(run, CHUNKS)
