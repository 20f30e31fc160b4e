"""Alignment of two tokenizers' ids over the same texts.

No token of either tokenizer goes on from a word into the space after it. Both sides
therefore end a token there, and a text's ids are those of its words in a row, each with
the white space before it. Words repeat, so each worker encodes and aligns a word once.

Tokens of both kinds that end together are linked. The shorter one's bytes then end
the longer one's, so the vocabularies alone bound the number of different linked
pairs (under half a million for 50,000 and 32,000 tokens). That makes the counts of
all links in a corpus a small table, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from casametrics.llm.token_ids import Numbers, PieceEncoder
from casametrics.llm.words import text_bytes, text_slices

#: A worker forgets its words beyond so many, or so many links in them.
CACHED_WINDOWS = 1 << 17
CACHED_LINKS = 1 << 22
#: The same for the pieces of words whose ids it knows.
CACHED_PIECES = 1 << 18

#: A space right after a word, unless only white space is left. Sentencepiece takes U+2581 for a space.
WORD_END = re.compile(r" (?<=[^\s▁] )(?=\s*\S)")

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary, which writes every byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [x for x in range(256) if x not in printable]
    byte_of = {chr(x): x for x in printable} | {chr(256 + k): x for k, x in enumerate(others)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for name, number in vocabulary.items():
        tokens[number] = bytes(byte_of[x] for x in name) if all(x in byte_of for x in name) else name.encode()
    return tokens


def piece_tokens(model) -> list[bytes]:
    """The bytes of each id of a sentencepiece model: U+2581 is a space, <0xHH> a byte."""
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    return [bytes([int(x[3:5], 16)]) if model.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(names)]


class Aligner:
    """Aligns the byte-level tokenizer file ``byte_level_file`` with the sentencepiece model ``piece_file``."""

    def __init__(self, byte_level_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self.a = PieceEncoder(byte_level_file, special_as_text=True, cached=CACHED_PIECES)
        self.b = SentencePieceProcessor(model_file=piece_file)
        self.tokens = byte_level_tokens(self.a.tokenizer.get_vocab(with_added_tokens=True)), piece_tokens(self.b)
        self.sizes = [np.array([len(x) for x in tokens]) for tokens in self.tokens]
        # A vocabulary with tokens of several words needs whole texts.
        self.word_end = re.compile("(?!)") if any(b" " in x.lstrip(b" ") for x in self.tokens[1]) else WORD_END
        # Each id as text, inside a group and at the end of its side of one.
        self.names = [f"{k}{mark}" for tokens, marks in zip(self.tokens, (",|", ",;"), strict=True) for k in range(len(tokens)) for mark in marks]
        self._clear()

    def _clear(self) -> None:
        self.words = Numbers()
        self.n_tokens = np.zeros((2, 0), np.int64)  # per side and word; 0 where a tokenizer changes its bytes
        self.groups: list[str] = []
        self.links = np.zeros(1 << 16, np.uint64)
        self.ends = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Which texts both tokenizers keep byte for byte; these texts' ids in a row and their counts, on both sides."""
        a, starts = self.a.encode([" " + x for x in texts], 0)
        keep = np.ones(len(a), bool)
        keep[starts[1:] - 1] = False  # the encoder's end marks
        a, a_counts = a[keep], np.diff(starts) - 1
        b = self.b.encode(texts, num_threads=1)
        b_counts = np.fromiter(map(len, b), np.int64, len(b))
        b = np.fromiter(chain.from_iterable(b), np.uint32, b_counts.sum())
        good = np.array([x != "" for x in texts])
        whole = "".join([" " + x for x in texts if x]).encode()
        sides = [(a, a_counts), (b, b_counts)]
        for tokens, (ids, counts) in zip(self.tokens, sides, strict=True):
            ids = ids[np.repeat(good, counts)]
            if b"".join(map(tokens.__getitem__, ids.tolist())) != whole:
                # Some text isn't kept: look at each.
                edges = [0, *np.cumsum(np.where(good, counts, 0)).tolist()]
                parts = [b"".join(map(tokens.__getitem__, ids[i:j].tolist())) for i, j in zip(edges[:-1], edges[1:], strict=True)]
                good = np.array([x != "" and part == b" " + x.encode() for x, part in zip(texts, parts, strict=True)])
                whole = "".join([" " + x for x, y in zip(texts, good, strict=True) if y]).encode()
        sides = [(ids[np.repeat(good, counts)], counts[good]) for ids, counts in sides]
        return good, sides

    def _shared(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which a tokens and which b tokens end at the same byte, where both sides cover the same bytes."""
        ends = [np.cumsum(sizes[ids]) for ids, sizes in zip((a, b), self.sizes, strict=True)]
        at = np.zeros(ends[0][-1] + 1 if len(a) else 1, np.uint8)
        for end in ends:
            at[end] += 1
        return at[ends[0]] == 2, at[ends[1]] == 2

    def _learn(self) -> None:
        """Align the words that have just got their numbers, all at once."""
        words, self.words.new = self.words.new, []
        if not words:
            return
        good, ((a, a_counts), (b, b_counts)) = self._encode(words)
        counts = np.zeros((2, len(words)), np.int64)
        counts[:, good] = a_counts, b_counts
        self.n_tokens = np.concatenate([self.n_tokens, counts], axis=1)
        a_last, b_last = self._shared(a, b)
        # Behind the a ids of a group stand its b ids.
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        names = np.zeros(len(a) + len(b), np.int64)
        b_before = np.append(0, np.flatnonzero(b_last) + 1)
        names[np.arange(len(a)) + b_before[a_group]] = 2 * a.astype(np.int64) + a_last
        names[np.arange(len(b)) + (np.flatnonzero(a_last) + 1)[b_group]] = 2 * (b.astype(np.int64) + len(self.tokens[0])) + b_last
        text = list(map(self.names.__getitem__, names.tolist()))
        edges = [0, *np.cumsum(counts.sum(axis=0)).tolist()]
        self.groups += ["".join(text[i:j]) for i, j in zip(edges[:-1], edges[1:], strict=True)]
        links = a[a_last].astype(np.uint64) << np.uint64(32) | b[b_last]
        ends = self.ends[-1] + np.append(0, np.cumsum(a_last))[np.cumsum(counts[0])]
        while ends[-1] > len(self.links):
            self.links = np.concatenate([self.links, np.zeros_like(self.links)])
        self.links[self.ends[-1] : ends[-1]] = links
        self.ends = np.concatenate([self.ends, ends])

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, bytes]]:
        """n_a, n_b, n_groups, groups and links of each text."""
        words = [self.word_end.split(x) if x else [] for x in texts]
        if len(self.words) > CACHED_WINDOWS or len(self.links) > CACHED_LINKS:
            self._clear()
        edges = np.append(0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words))))
        numbers = np.fromiter(map(self.words.__getitem__, chain.from_iterable(words)), np.int64, edges[-1])
        self._learn()
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        before = np.append(0, np.cumsum(sizes))
        links = self.links[np.arange(before[-1]) + np.repeat(self.ends[numbers] - before[:-1], sizes)].astype("<u8").tobytes()
        n_a, n_b, changed = (np.diff(np.append(0, np.cumsum(x))[edges]).tolist() for x in (*self.n_tokens[:, numbers], self.n_tokens[0, numbers] == 0))
        groups, edges, before = list(map(self.groups.__getitem__, numbers.tolist())), edges.tolist(), before[edges].tolist()
        found = []
        for n, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if i == j or changed[n]:
                found.append((0, 0, 0, "", b""))
                continue
            low, high = before[n], before[n + 1]
            found.append((n_a[n], n_b[n], high - low, "".join(groups[i:j])[:-1], links[8 * low : 8 * high]))
        return found


@lru_cache(maxsize=1)
def _aligner(byte_level_file: str, piece_file: str) -> Aligner:
    """The worker's aligner, kept from task to task."""
    return Aligner(byte_level_file, piece_file)


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the ids of two tokenizers over every text of ``docs`` (doc_id, text).

    Tokenizer a encodes a space and the text, b the text, to which it adds that
    space itself. Strings of special tokens count as plain text. Returns doc_id,
    n_a and n_b (tokens), n_groups, groups and links. A group is the least run of
    tokens that covers the same bytes on both sides; ``groups`` lists them as
    ``a1,a2|b1;a3|b2,b3``. The last a and b token of each group are linked; ``links``
    holds a link as a little-endian unsigned 64-bit number, a's id in its upper half.

    A text that is null or empty, or that a tokenizer doesn't keep byte for byte,
    has no tokens. Repeated rows and null ids stay as they are; other columns are
    ignored; an empty table gives no rows. A task's memory is bounded by its longest text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text", limit=1 << 18):
                found = zip(*_aligner(byte_level_file, piece_file).align(rows.column("text").fill_null("").to_pylist()), strict=True)
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                columns = [pa.array(x, kind) for x, kind in zip(found, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], [x.split()[0] for x in ALIGNED.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in ``aligned``: link, n, and whether no pair with the same b id has more (best)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for rows in text_slices(batch, "links"):
                new, repeats = np.unique(text_bytes(rows.column("links"))[0].view("<u8"), return_counts=True)
                links, place = np.unique(np.concatenate([links, new]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, repeats]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links.view(np.int64)), pa.array(counts)], ["link", "n"])

    totals = aligned.select("links").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("link").bitwiseAND(0xFFFFFFFF)))
    return totals.select("link", "n", (F.col("n") == most).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` without its links, but with n_best and count_sum.

    These are, per document, how many of its links are the best for their b id, and
    the sum of the links' corpus-wide ``counts`` (of ``count_links``, whose size the
    vocabularies bound).
    """
    table = counts.toArrow().sort_by("link")
    held = aligned.sparkSession.sparkContext.broadcast([table.column(x).to_numpy() for x in ("link", "n", "best")])
    kept = aligned.drop("links").schema
    names = [*kept.names, "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = held.value
        for batch in batches:
            for rows in text_slices(batch, "links"):
                data, offsets = text_bytes(rows.column("links"))
                at = np.searchsorted(known, data.view("<i8"))
                sums = [np.append(0, np.cumsum(x[at]))[offsets // 8] for x in (best, n)]
                columns = [*rows.drop_columns("links").columns, *(pa.array(np.diff(x).astype(np.int64)) for x in sums)]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = StructType([*kept, StructField("n_best", LongType()), StructField("count_sum", LongType())])
    return aligned.select(*kept.names, "links").mapInArrow(run, schema)
