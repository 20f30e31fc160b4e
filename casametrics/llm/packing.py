"""Best-fit-decreasing packing of token ids into fixed-length training sequences.

A document longer than a sequence is first cut into full windows. The pieces are
dealt evenly over groups of about ``GROUP_PIECES``; inside a group they are placed
by decreasing length, each into the open window with the least room that still
holds it. A segment tree over the remaining capacities finds that window in a few
steps. A group leaves about one window partly filled, so padding stays a small
fraction of a percent at any input size, and no task ever holds more than a group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casametrics.llm.token_ids import CACHED_PIECES, encoder
from casametrics.llm.words import text_slices

GROUP_PIECES = 4096

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
PACKED = PIECES + ", sequence_id long, offset long"


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it of each piece; every length is from 1 to ``capacity``."""
    leaves = 1 << capacity.bit_length()
    open_windows = np.zeros(2 * leaves, np.int64).tolist()  # per node, how many windows below it are open
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def count(room: int, change: int) -> None:
        node = room + leaves
        while node:
            open_windows[node] += change
            node >>= 1

    def tightest(length: int) -> int:
        """The smallest room of at least ``length`` with an open window, or 0."""
        node = length + leaves
        if open_windows[node]:
            return length
        while node > 1:
            if not node & 1 and open_windows[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node if open_windows[2 * node] else 2 * node + 1
                return node - leaves
            node >>= 1
        return 0

    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room = tightest(length)
        if room:
            into = by_room[room].pop()
            count(room, -1)
        else:
            into, room, rooms = rooms, capacity, rooms + 1
        window[piece], offset[piece] = into, capacity - room
        if room > length:
            by_room[room - length].append(into)
            count(room - length, 1)
    return window, offset


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048, cached_pieces: int = CACHED_PIECES
) -> DataFrame:
    """Tokenize every text of ``docs`` (doc_id, text) and pack the ids into sequences.

    One row per piece: doc_id, start (its document's ids before it), length,
    doc_tokens (all ids of the document, with ``end_id`` at its end), ids (the
    piece's, as little-endian unsigned 32-bit integers), sequence_id and offset.
    The pieces of a sequence lie one after another from offset 0 and never exceed
    ``capacity``. A null text counts as empty and so is one id long; rows that
    share a doc_id are packed separately; other columns are ignored; an empty
    table gives no rows. Every worker remembers the ids of up to about ``cached_pieces``
    pieces of text; fewer take less memory and more time.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tells rows with the same doc_id apart: by their texts, and equal ones, which follow each other,
        # by a number. Unlike a row number, it doesn't depend on how the rows came, so a task run again deals alike.
        last, repeats = None, 0
        partition = TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows in text_slices(batch, "text", limit=2 << 20):
                ids, starts = encoder(tokenizer_file, cached_pieces).encode(rows.column("text").fill_null("").to_pylist(), end_id)
                doc_tokens = np.diff(starts)
                windows = -(-doc_tokens // capacity)
                doc = np.repeat(np.arange(len(doc_tokens)), windows)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)) * capacity
                length = np.minimum(capacity, doc_tokens[doc] - start)
                edges = np.append(starts[doc] + start, len(ids)).astype(np.int64) * 4
                marks = []
                for row in zip(rows.column("doc_id").to_pylist(), rows.column("text_hash").to_pylist(), strict=True):
                    last, repeats = row, repeats + 1 if row == last else 0
                    marks.append(row[1] ^ (partition + repeats))
                payload = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(doc), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(doc)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(doc_tokens[doc]),
                        payload.cast(pa.binary()),
                        pa.array(np.array(marks, np.int64)[doc]),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids", "mark"],
                )

    def pack(pieces: pa.Table) -> pa.Table:
        group = pieces.column("group")[0].as_py()
        order = pa.compute.sort_indices(pieces, [(x, "ascending") for x in ("doc_id", "start", "length")])
        pieces = pieces.take(order).drop_columns("group")
        window, offset = best_fit_decreasing(pieces.column("length").to_numpy(), capacity)
        pieces = pieces.append_column("sequence_id", pa.array(window + (group << 32)))
        return pieces.append_column("offset", pa.array(offset))

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    groups = math.ceil((rows + (size or 0) / capacity / 4) / GROUP_PIECES) or 1
    dealt = F.pmod(F.xxhash64("doc_id", "start", "mark"), F.lit(groups))
    together = docs.withColumn("text_hash", F.xxhash64("text")).sortWithinPartitions("doc_id", "text_hash")
    return together.mapInArrow(cut, PIECES + ", mark long").withColumn("group", dealt).drop("mark").groupBy("group").applyInArrow(pack, PACKED)
