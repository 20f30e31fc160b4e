"""Fill-in-the-middle training texts: a document's middle moves behind its ends.

A text is cut twice between units (a word with the white space before it). Moving
a part shifts all its bytes alike, so one difference array with an entry per part
gives every byte of a whole batch its shift once it is summed up. The output is
built by one scatter to the shifted places, and the same shifts gather the text
back from it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casametrics.llm.words import WHITESPACE, text_bytes, text_slices

#: Marks before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_FORMS = np.array([PLAIN, PREFIX_FIRST, SUFFIX_FIRST])
#: Per form, where prefix, suffix and middle stand in the output.
_PLACES = np.array([[0, 2, 1], [0, 1, 2], [1, 0, 2]])

TRANSFORMED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _check(markers: Sequence[str]) -> list[bytes]:
    """The markers as bytes; none may hold another or end as one begins, or outputs would be ambiguous."""
    marks = [x.encode() for x in markers]
    clash = any(a[-k:] == b[:k] for a, b in product(marks, marks) for k in range(1, len(a) + (a is not b)) if k <= len(b))
    if len(marks) != 3 or not all(marks) or clash or any(a in b for a, b in product(marks, marks) if a is not b):
        raise ValueError(f"markers must be three texts that can't overlap: {markers}")
    return marks


def _unit_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of units of each text and the two byte places where it is cut."""
    inside = ~WHITESPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    word_ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    first = np.searchsorted(word_ends, offsets, side="right")
    words = np.diff(first)
    last_end = np.append(0, word_ends)[first[1:]]
    # White space after the last word is a unit too.
    units = words + (np.where(words > 0, last_end, offsets[:-1]) < offsets[1:])
    cuts = np.sort(draws % (units + 1), axis=0)
    at = np.append(word_ends, 0)[np.minimum(first[:-1] + cuts - 1, len(word_ends))]
    return units, np.where(cuts == 0, offsets[:-1], np.where(cuts > words, offsets[1:], at))


def _shifts(starts: np.ndarray, sizes: np.ndarray, form: np.ndarray, marks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How far every text byte moves, where the markers go, and where each output starts.

    ``starts`` holds each text's first byte and ``sizes`` its prefix, middle and suffix bytes (3 rows).
    """
    prefix, middle, suffix = sizes
    parts = np.stack([prefix, suffix, middle])  # the order of the markers
    marked = np.where(form > 0, np.array([[len(x)] for x in marks]), 0)
    places = _PLACES[form].T
    # A part starts behind its own marker and behind all parts, with their markers, that stand before it.
    own = np.stack([(np.where(places < p, parts + marked, 0)).sum(axis=0) for p in places]) + marked
    out_starts = np.concatenate([[0], np.cumsum(sizes.sum(axis=0) + marked.sum(axis=0))])
    out_at = out_starts[:-1] + own
    text_at = np.stack([starts, starts + prefix, starts + prefix + middle])  # prefix, middle, suffix
    shift = (out_at[[0, 2, 1]] - text_at).T.ravel()
    change = np.zeros(int(sizes.sum()) + 1, np.int64)
    np.add.at(change, text_at.T.ravel(), np.diff(shift, prepend=0))
    return np.cumsum(change[:-1]), out_at - marked, out_starts


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers[1:]).cast(pa.string())


def move_middles(texts: pa.Array, draws: np.ndarray, changed: np.ndarray, suffix_first: np.ndarray, markers: Sequence[str] = MARKERS) -> list[pa.Array]:
    """n, form, prefix_chars, middle_chars and output of each text.

    ``draws`` (two rows) choose the cuts; a text stays plain unless ``changed``, and
    also when it is empty or holds a marker.
    """
    marks = _check(markers)
    texts = texts.fill_null("")
    data, offsets = text_bytes(texts)
    units, (low, high) = _unit_cuts(data, offsets, draws)
    free = changed & (np.diff(offsets) > 0)
    for mark in markers:
        free &= ~pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    form = np.where(free, np.where(suffix_first, 2, 1), 0)
    shift, marker_at, out_starts = _shifts(offsets[:-1], np.stack([low - offsets[:-1], high - low, offsets[1:] - high]), form, marks)
    out = np.zeros(out_starts[-1], np.uint8)
    out[np.arange(len(data)) + shift] = data
    for mark, at in zip(marks, marker_at[:, form > 0], strict=True):
        for k, byte in enumerate(mark):
            out[at + k] = byte
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # bytes that begin a code point
    plain = form == 0
    return [
        pa.array(units.astype(np.int64)),
        pa.array(_FORMS[form]),
        pa.array(chars[low] - chars[offsets[:-1]], mask=plain),
        pa.array(chars[high] - chars[low], mask=plain),
        _strings(out, out_starts),
    ]


def restore_middles(outputs: pa.Array, form: np.ndarray, markers: Sequence[str] = MARKERS) -> pa.Array:
    """The texts from which ``move_middles`` made ``outputs``, given the outputs and their forms alone."""
    marks = _check(markers)
    data, offsets = text_bytes(outputs)
    form = np.searchsorted(_FORMS, form) if len(form) else np.zeros(0, int)
    at = np.stack([pc.find_substring(outputs, x).to_numpy(zero_copy_only=False) for x in markers])
    # A part reaches from behind its marker to the next marker, or the end.
    length, widths = np.diff(offsets), np.array([[len(x)] for x in marks])
    ends = np.stack([np.where(at > a, at, length).min(axis=0) for a in at])
    prefix, suffix, middle = np.where(form > 0, ends - at - widths, np.stack([length, 0 * length, 0 * length]))
    sizes = np.stack([prefix, middle, suffix])
    text_offsets = np.concatenate([[0], np.cumsum(sizes.sum(axis=0))])
    shift, _, _ = _shifts(text_offsets[:-1], sizes, form, marks)
    return _strings(data[np.arange(len(shift)) + shift], text_offsets)


def fill_in_middle(
    docs: DataFrame, rate: int = 50, suffix_first_rate: int = 80, seed: int = 42, markers: Sequence[str] = MARKERS
) -> DataFrame:
    """Move the middle of ``rate`` percent of the texts of ``docs`` (doc_id, text) to their end.

    Returns doc_id, n (units: words with the white space before them, and white
    space at the end), form, prefix_chars, middle_chars (code points; null for a
    plain text) and output. Form ``psm`` puts the marked prefix first, ``spm``
    the marked suffix; ``suffix_first_rate`` percent of the changed texts take the
    latter. Cuts and forms depend on ``seed`` and doc_id alone, so rows that share
    an id draw alike, as do all rows without one. Null texts count as empty; empty
    texts and those that hold a marker stay ``plain``, as they are. Other columns
    are ignored, and an empty table gives no rows. A task's memory is bounded by
    its longest text.
    """
    _check(markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), digest.alias("digest"))
    draws = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                h = [part.column(f"h{k}").to_numpy() for k in range(1, 5)]
                columns = move_middles(part.column("text"), np.stack(h[:2]), h[2] % 100 < rate, h[3] % 100 < suffix_first_rate, markers)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], [x.split()[0] for x in TRANSFORMED.split(", ")])

    return rows.select("doc_id", "text", *draws).mapInArrow(run, TRANSFORMED)


def restore_texts(transformed: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """``transformed`` (as ``fill_in_middle`` returns it) with the original ``text``, rebuilt from output and form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "output"):
                text = restore_middles(part.column("output"), part.column("form").to_numpy(zero_copy_only=False).astype(str), markers)
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "text"])

    return transformed.mapInArrow(run, TRANSFORMED + ", text string")
