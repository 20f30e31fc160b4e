"""SimHash near-duplicates by deletion-variant signatures.

Two 64-bit fingerprints that differ in at most two bits agree, up to one bit, on
at least one of their two halves. Indexing each half with every single bit masked
out in turn ("one-wildcard variants") turns that into an equality join. Where a
half may differ by one bit, the other differs by one at most, so one of its own
halves is equal and joins the key; where a half is equal, one third of the other
is. Keys therefore hold 43 to 48 fixed bits, and few unrelated fingerprints meet.

Fingerprints are joined once each, whatever number of documents carries them.
Links become components by alternating star contractions, with every round
stored in the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casametrics.llm.components import connected_components
from casametrics.llm.words import split_words, text_slices
from casametrics.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
_THIRDS = (0x7FF, 0x3FF800, 0xFFC00000)
_HALVES = (0xFFFF, 0xFFFF0000)


def _fingerprint(hashes: np.ndarray) -> int:
    """The bits that more than half of the 64-bit ``hashes`` have set."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the 64-bit SimHash (a signed long) of every text of ``docs``.

    Features are the text's word shingles, repeats included, hashed with XXH64
    (seed 42). A text with fewer words is one shingle; one without words gives 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            for rows in text_slices(batch, "text"):
                words = split_words(rows.column("text"))
                # The words of all texts joined by single spaces: a shingle is then one slice.
                lengths = words.ends - words.starts
                ends = np.cumsum(lengths + 1) - 1
                starts = ends - lengths
                joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
                take = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                joined[np.repeat(starts, lengths) + take] = words.data[np.repeat(words.starts, lengths) + take]
                view = joined.tobytes()
                found = []
                for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                    if a == b:
                        found.append(0)
                        continue
                    span = min(shingle_words, b - a)
                    pairs = zip(starts[a : b - span + 1].tolist(), ends[a + span - 1 : b].tolist(), strict=True)
                    hashes = [xxh64_intdigest(view[s:e], 42) for s, e in pairs]
                    found.append(_fingerprint(np.array(hashes, np.uint64)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, bits long")


def _keys(bits: str = "bits") -> F.Column:
    """All signatures of a fingerprint: (kind, value) pairs of which linked fingerprints share one."""
    halves = (f"({bits} & 4294967295)", f"shiftrightunsigned({bits}, 32)")
    keys = []
    for side in (0, 1):
        whole, other = halves[side], halves[1 - side]
        for n, third in enumerate(_THIRDS):
            keys.append(f"named_struct('kind', {200 + 3 * side + n}, 'value', shiftleft({whole}, 32) | ({other} & {third}))")
    for n, part in enumerate(_HALVES):
        keys_of = f"named_struct('kind', {64 * n} + bit, 'value', shiftleft({halves[0]} & ~shiftleft(1L, bit), 32) | ({halves[1]} & {part}))"
        keys.append(f"transform(sequence(0, 31), bit -> {keys_of})")
    return F.expr(f"concat(array({', '.join(keys[:6])}), {keys[6]}, {keys[7]})")


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs (low, high) of the ``distinct`` fingerprints (column bits) that differ in at most ``MAX_BITS`` bits.

    A pair can meet under several signatures and is then returned as often.
    """
    keyed = distinct.select("bits", F.explode(_keys()).alias("key")).select("bits", F.xxhash64("key.kind", "key.value").alias("key"))
    left, right = keyed.withColumnRenamed("bits", "low"), keyed.withColumnRenamed("bits", "high")
    close = F.expr(f"low < high and bit_count(low ^ high) <= {MAX_BITS}")
    # Spark sizes the signatures like the fingerprints they come from, 70 times too small, and would broadcast them.
    return left.join(right.hint("merge"), "key").where(close).select("low", "high")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, bits (the SimHash) and component_id of every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most two bits;
    component_id is the smallest doc_id that links reach, the document itself
    included. A null text counts as empty; texts without words have fingerprint 0
    and are linked like any other. Rows with a null doc_id belong to the component
    of their fingerprint but never name it (null if nothing else does). Repeated
    rows stay; other columns are ignored; an empty table gives no rows.
    """
    marked = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("node")))
    links = linked_fingerprints(distinct.select("bits")).distinct()
    # Components over fingerprints, then the smallest document of each.
    roots = connected_components(links.toDF("a", "b"))
    named = distinct.join(roots.withColumnRenamed("vertex", "bits"), "bits", "left")
    named = named.select("bits", "node", F.coalesce("component", "bits").alias("root"))
    smallest = named.groupBy("root").agg(F.min("node").alias("component_id"))
    labels = named.join(smallest, "root").select("bits", "component_id")
    return marked.join(labels, "bits").select("doc_id", "bits", "component_id")


def keep_first_of_component(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` without the near-duplicates of a document with a smaller doc_id.

    All columns stay. Rows with a null doc_id stay.
    """
    later = near_duplicates(docs, shingle_words).where("doc_id <> component_id").select(F.col("doc_id").alias("__later_id"))
    return docs.join(later, F.col("doc_id") == F.col("__later_id"), "left_anti")
