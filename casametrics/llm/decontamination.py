"""Finds benchmark passages in training texts by spaced-seed hashing.

A spaced seed is a window of words with some positions masked out, so a passage
with single words replaced still shares seeds with its benchmark item. The seeds
of all benchmark items meet those of the texts in an equality join. A shared seed
only proposes an alignment of text and item; there, all their words are compared.
An alignment counts as an overlap when enough of the words in a stretch are equal.

Before the join, texts drop the seeds that no item has, by a bit table of fixed
size. It only saves work: a larger benchmark fills the table and lets more seeds
through to the join, which decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casametrics.llm.words import PUNCTUATION, mix, split_words, text_slices, word_hashes
from casametrics.session import materialize

#: Which words of a window count. Wherever a fifth of the words of a stretch of ``LEAST_WORDS``
#: to ``OVERLAP_WORDS`` words is replaced, one of these seeds stays intact.
MASKS = ((1, 1, 1, 1, 1), (1, 1, 1, 0, 1, 1), (1, 1, 0, 1, 0, 1, 1), (1, 1, 1, 1, 0, 0, 1))
LEAST_WORDS = 7
#: Shorter items must stand in a text word for word, so all their words form the seed.
SHORT_MASKS = tuple((1,) * n for n in range(1, LEAST_WORDS))
OVERLAP_WORDS = 13
EQUAL_SHARE = 0.8
TABLE_BITS = 24

SEEDS = "id long, position int, seed long"
WORDS = "id long, position int, words int, word long"


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word of ``texts``: its text, its position there, the text's words and its hash."""
    words = split_words(pc.utf8_lower(texts.fill_null("")), PUNCTUATION)
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    return text, np.arange(len(text)) - words.first[text], counts[text], word_hashes(words)


def _seeds(hashes: np.ndarray, room: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the seed of every window of a mask; ``room`` has the words from each one to its text's end."""
    mask = (*MASKS, *SHORT_MASKS)[number]
    whole = np.flatnonzero(room >= len(mask))
    seed = np.full(len(whole), number + 1, np.uint64)
    for k in np.flatnonzero(mask):
        seed = mix(seed * np.uint64(0x9E3779B97F4A7C15) + hashes[whole + k])
    return whole, seed


def _seed_rows(table: DataFrame, id_column: str, masks: list[int], bits: np.ndarray | None = None) -> DataFrame:
    """The seeds of every text by the numbered ``masks``; with ``bits``, only those that the bit table holds.

    Without ``bits`` the texts are items, of which only short ones have seeds of all their words.
    """
    held = None if bits is None else table.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                text, position, words, hashes = _words(rows.column("text"))
                for n in masks:
                    at_word, seed = _seeds(hashes, words - position, n)
                    keep = np.arange(len(seed))
                    if held is None:
                        size = words[at_word]
                        keep = np.flatnonzero(size >= LEAST_WORDS if n < len(MASKS) else size == n - len(MASKS) + 1)
                    if held is not None:
                        for shift in (0, 32):
                            at = (seed[keep] >> np.uint64(shift)) & np.uint64((1 << TABLE_BITS) - 1)
                            keep = keep[(held.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column("id").take(pa.array(text[at_word[keep]])),
                            pa.array(position[at_word[keep]].astype(np.int32)),
                            pa.array(seed[keep].view(np.int64)),
                        ],
                        ["id", "position", "seed"],
                    )

    return table.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(run, SEEDS)


def _word_rows(table: DataFrame, id_column: str) -> DataFrame:
    """The words of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                text, position, words, hashes = _words(rows.column("text"))
                columns = [pa.array(x.astype(np.int32)) for x in (position, words)]
                columns = [rows.column("id").take(pa.array(text)), *columns, pa.array(hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "position", "words", "word"])

    return table.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(run, WORDS)


def _bit_table(seeds: DataFrame) -> np.ndarray:
    """A table of 2^TABLE_BITS bits with two bits set per seed; its size doesn't depend on ``seeds``."""
    places = F.explode(F.array(*(F.expr(f"shiftrightunsigned(seed, {k}) & {(1 << TABLE_BITS) - 1}") for k in (0, 32))))
    octets = seeds.select(places.alias("place")).groupBy(F.expr("shiftright(place, 3)").alias("octet"))
    found = octets.agg(F.expr("bit_or(shiftleft(1, cast(place & 7 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    table[found.column("octet").to_numpy()] = found.column("bits").to_numpy().astype(np.uint8)
    return table


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The passages that texts of ``docs`` (doc_id, text) share with ``benchmark`` items (item_id, text).

    One row per doc_id and item_id: doc_start, the number of words before the
    passage in the document, and equal_words, the words found equal there. A
    passage counts if, in some stretch of ``OVERLAP_WORDS`` words (or the whole
    item, if it is shorter), at least 80 % of the words are equal, in order and at
    the same distances. Items of fewer than ``LEAST_WORDS`` words, which a replaced word
    would leave with little of their own, count where all their words stand in a row.
    Words are runs of letters and digits; case is ignored. Null texts have no words; rows with a null doc_id or item_id
    take no part; rows that share an id count as one; other columns are ignored;
    an empty table gives no rows.
    """
    benchmark = benchmark.where("item_id is not null")
    item_words = _word_rows(benchmark, "item_id")
    item_words = materialize(item_words.select(F.col("id").alias("item_id"), F.col("position").alias("item_at"), "words", "word").distinct())
    short = [r.words for r in item_words.where(F.col("words") < LEAST_WORDS).select("words").distinct().collect()]
    masks = [*range(len(MASKS)), *(len(MASKS) + n - 1 for n in sorted(short))]
    items = materialize(_seed_rows(benchmark, "item_id", masks).distinct())
    docs = docs.where("doc_id is not null")
    hits = _seed_rows(docs, "doc_id", masks, _bit_table(items)).select(F.col("id").alias("doc_id"), F.col("position").alias("doc_at"), "seed")
    met = hits.join(items.select(F.col("id").alias("item_id"), F.col("position").alias("item_at"), "seed"), "seed")
    proposed = materialize(met.select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct())

    wanted = proposed.join(item_words, "item_id").withColumn("doc_at", F.col("shift") + F.col("item_at"))
    near = docs.join(proposed.select(F.col("doc_id").alias("__near_id")).distinct(), F.col("doc_id") == F.col("__near_id"), "left_semi")
    doc_words = _word_rows(near, "doc_id").select(F.col("id").alias("doc_id"), F.col("position").alias("doc_at"), "word")
    equal = wanted.join(doc_words, ["doc_id", "doc_at", "word"])
    aligned = equal.groupBy("doc_id", "item_id", "shift").agg(F.max("words").alias("words"), F.array_sort(F.collect_set("item_at")).alias("at"))
    aligned = aligned.withColumn("stretch", F.least("words", F.lit(OVERLAP_WORDS)))
    aligned = aligned.withColumn("needed", F.expr(f"if(words < {LEAST_WORDS}, words, cast(ceil(stretch * {EQUAL_SHARE}) as int))")).where("size(at) >= needed")
    # Words that are equal by chance, far from any dense stretch, are no part of the passage.
    dense = "exists(sequence(greatest(k - needed + 1, 0), least(k, size(at) - needed)), i -> at[i + needed - 1] - at[i] < stretch)"
    passages = aligned.withColumn("at", F.expr(f"filter(at, (x, k) -> {dense})")).where("size(at) > 0")
    return (
        passages.groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct((F.col("shift") + F.col("at")[0]).alias("doc_start"), F.size("at").alias("equal_words")), F.size("at")).alias("best"))
        .select("doc_id", "item_id", "best.doc_start", "best.equal_words")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with ``benchmark``; all columns stay."""
    leaked = benchmark_overlaps(docs, benchmark).select(F.col("doc_id").alias("__leaked_id")).distinct()
    return docs.join(leaked, F.col("doc_id") == F.col("__leaked_id"), "left_anti")
