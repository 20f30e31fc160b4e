"""Token ids stored as compressed byte planes, in document order.

The ids of one segment (whole documents, about a million ids) are cut into
blocks of ``BLOCK_IDS``. Each block is transposed into four byte planes, so that
the almost constant high bytes lie together, and each plane becomes one zstandard
frame. A segment row holds the frames end to end, the index of frame lengths, and
the ids and token counts of its documents. Segments are rows of a Parquet folder:
Spark commits them, finds them again after a lost executor and reads them by any
path that it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casametrics.llm.token_ids import encoder
from casametrics.llm.words import text_slices

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20

SEGMENTS = (
    "part int, part_start long, n_ids long, block_ids int, doc_ids array<long>, doc_tokens array<long>, "
    "frame_bytes array<int>, frames binary"
)
DOCUMENTS = "part int, part_start long, doc_id long, n_tokens long, ids binary"


def shuffle_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[list[int], bytes]:
    """Frame lengths and frames of ``ids``: four byte planes per block, each compressed alone."""
    compressor = zstandard.ZstdCompressor(level=1)
    frames = [
        compressor.compress(np.ascontiguousarray(plane).tobytes())
        for at in range(0, len(ids), block_ids)
        for plane in ids[at : at + block_ids].astype("<u4").view(np.uint8).reshape(-1, 4).T
    ]
    return [len(x) for x in frames], b"".join(frames)


def restore_planes(frame_bytes: list[int], frames: bytes) -> np.ndarray:
    """The ids that ``shuffle_planes`` stored."""
    decompressor, blocks, at = zstandard.ZstdDecompressor(), [], 0
    for k in range(0, len(frame_bytes), 4):
        planes = []
        for size in frame_bytes[k : k + 4]:
            planes.append(np.frombuffer(decompressor.decompress(frames[at : at + size]), np.uint8))
            at += size
        blocks.append(np.stack(planes, axis=1).reshape(-1).view("<u4"))
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write its ids to the new folder ``path``.

    A null text counts as empty; each document ends with ``end_id``. Rows are
    stored in ascending doc_id (a null first; rows that share an id stay separate).
    Other columns are ignored. An empty table gives an empty folder of segments.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, part_start = TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        doc_tokens: list[int] = []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(held)
            frame_bytes, frames = shuffle_planes(ids)
            row = [part, part_start, len(ids), BLOCK_IDS, doc_ids, doc_tokens, frame_bytes, frames]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            kinds += [pa.list_(pa.int32()), pa.binary()]
            names = [x.split()[0] for x in SEGMENTS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds, strict=True)], names)

        for batch in batches:
            for rows in text_slices(batch, "text", limit=2 << 20):
                ids, starts = encoder(tokenizer_file).encode(rows.column("text").fill_null("").to_pylist(), end_id)
                held.append(ids)
                doc_ids += rows.column("doc_id").to_pylist()
                doc_tokens += np.diff(starts).tolist()
                if sum(map(len, held)) >= SEGMENT_IDS:
                    yield segment()
                    part_start += sum(doc_tokens)
                    held, doc_ids, doc_tokens = [], [], []
        if doc_ids:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before it; ``ids`` are its ids as
    little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = restore_planes(row["frame_bytes"], row["frames"])
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                payload = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(starts + row["part_start"], pa.int64()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["doc_tokens"], pa.int64()),
                        pa.array(payload, pa.binary()),
                    ],
                    ["part", "part_start", "doc_id", "n_tokens", "ids"],
                )

    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row per written partition: what lies before each, in the order of the documents.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = F.sum("part_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    stored = segments.select("part", "part_start", "doc_ids", "doc_tokens", "frame_bytes", "frames")
    return (
        stored.mapInArrow(decode, DOCUMENTS)
        .join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")
    )
