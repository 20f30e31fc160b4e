"""Finds personal data with patterns and a semi-Markov conditional random field.

Patterns find the plain forms. The random field scores whole candidate spans by
their features (digits, separators, check sums, what surrounds them) and picks the
best cut of a passage into spans and ordinary tokens at once, so it also finds
forms that no pattern lists. It learns from the pattern matches of a sample and
only adds spans where no pattern matched.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casametrics.llm.words import text_bytes, text_slices

KINDS = ("email", "ip", "card", "phone")
#: How many documents learning reads, and how many passages of them, unless told otherwise.
SAMPLE_DOCUMENTS = 12_000
SAMPLE_PASSAGES = 1_500
EPOCHS = 12
#: Longest candidate span, in tokens.
SPAN_TOKENS = 14
#: How many tokens start the spans that are scored together; bounds the memory for texts of any length.
BLOCK_TOKENS = 256
#: Characters before the first digit or @ of a passage to learn from.
SAMPLE_MARGIN = 48

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_ONE_TOKEN = r"[^\W\d_]++|[0-9]++|\s++|."
_TOKEN = re.compile(_ONE_TOKEN, re.DOTALL)
_REACH = re.compile(f"(?:{_ONE_TOKEN}){{0,{SPAN_TOKENS - 1}}}+", re.DOTALL)
_TWICE_REACH = re.compile(f"(?:{_ONE_TOKEN}){{0,{2 * SPAN_TOKENS - 2}}}+", re.DOTALL)
_CLUE = re.compile(r"[0-9]+|@")
_NO_DIGIT = re.compile(r"[^0-9]+")
_LETTER = re.compile(r"[^\W\d_]")
_STRANGE = re.compile(r"[^\w +().@%-]")


def _luhn(digits: str) -> bool:
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in text.split("."))
    digits = "".join(x for x in text if "0" <= x <= "9")
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses without overlap; goes from @ to @, so long words cost no more than others."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all pattern matches of ``text``, sorted."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for number, kind in enumerate(KINDS[1:], 1):
        if kind != "phone" or "+" in text:
            found += [(m.start(), number, m.end()) for m in _PATTERNS[kind].finditer(text) if _valid(kind, m[0])]
    return sorted(found)


@dataclass(frozen=True)
class Passage:
    """Tokens cut at ``edges``, and the features of each candidate span.

    ``spans`` are (first edge, last edge); entity spans hold a digit or @ and
    start and end with neither white space nor the middle of a number.
    """

    edges: list[int]
    spans: list[tuple[int, int]]
    features: np.ndarray


def _span_features(text: str, a: int, b: int, tokens: int) -> list[float]:
    span, before, after = text[a:b], text[a - 1 : a], text[b : b + 1]
    digits = _NO_DIGIT.sub("", span)
    letters = _LETTER.search(span)
    local, sign, domain = span.partition("@")
    parts = span.split(".")
    numbers = all(x.isascii() and x.isdigit() for x in parts)
    return [
        1.0,
        sign == "@" and "@" not in domain,
        bool(sign and local) and bool(_DOMAIN.fullmatch(domain)),
        bool(sign) and " " in span,
        bool(letters),
        bool(letters) and not sign,
        len(digits) < 7,
        9 <= len(digits) <= 11,
        12 <= len(digits) <= 15,
        12 <= len(digits) <= 19 and _luhn(digits),
        len(digits) > 19,
        span[0] == "+",
        "(" in span and ")" in span,
        len(parts) == 4 and numbers,
        len(parts) == 4 and numbers and _valid("ip", span),
        "." in span,
        bool(_STRANGE.search(span)),
        before.isalnum() or before in ("+", "@", "_", "%"),
        before in (".", "-", "("),
        after.isalnum() or after in ("@", "_"),
        after in (".", "-") and text[b + 1 : b + 2].isalnum(),
        span[0].isalnum(),
        span[-1].isalnum(),
        tokens / SPAN_TOKENS,
    ]


FEATURES = 24


def _start_of_reach(text: str, at: int) -> int:
    """Where the last tokens before ``at`` begin that a span holding the token at ``at`` can include."""
    size = 128
    while True:
        part = text[max(0, at - size) : at]
        back = _REACH.match(part[::-1]).end()
        # A token that fills the part up to its edge may go on before it.
        if back < len(part) or size >= at:
            return at - back
        size *= 2


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of ``text`` in which a span can lie; no span can reach over a gap between them."""
    clue = _CLUE.search(text)
    while clue:
        low, near = _start_of_reach(text, clue.start()), True
        while near:
            last = clue.end()
            clue = _CLUE.search(text, last)
            near = clue and clue.start() < _TWICE_REACH.match(text, last).end()
        yield low, _REACH.match(text, last).end()


def _passage(text: str, edges: list[int], starts: int) -> Passage:
    """The spans between ``edges`` that start at one of the first ``starts`` tokens."""
    clue = [text[a] == "@" or "0" <= text[a] <= "9" for a in edges[:-1]]
    blank = [text[a].isspace() for a in edges[:-1]]
    spans = []
    for i in range(starts):
        some = False
        for j in range(i + 1, min(i + SPAN_TOKENS, len(clue)) + 1) if not blank[i] else ():
            some |= clue[j - 1]
            if some and not blank[j - 1]:
                spans.append((i, j))
    rows = [_span_features(text, edges[i], edges[j], j - i) for i, j in spans]
    return Passage(edges, spans, np.array(rows, np.float64).reshape(-1, FEATURES))


def passages(text: str) -> Iterator[Passage]:
    """Each region of a short ``text`` as one passage."""
    for low, high in regions(text):
        edges = [low, *(m.end() for m in _TOKEN.finditer(text, low, high))]
        yield _passage(text, edges, len(edges) - 1)


def _blocks(text: str, low: int, high: int) -> Iterator[tuple[Passage, int]]:
    """A region as passages of ``BLOCK_TOKENS`` span starts, and how many each has; they overlap by the longest span."""
    tokens, edges, starts = _TOKEN.finditer(text, low, high), [low], 0
    while len(edges) - 1 > starts or not starts:
        edges = edges[starts:]
        wanted = BLOCK_TOKENS + SPAN_TOKENS + 1
        edges += [m.end() for m in islice(tokens, wanted - len(edges))]
        starts = BLOCK_TOKENS if len(edges) == wanted else len(edges) - 1
        yield _passage(text, edges, starts), starts


def _forward(passage: Passage, scores: np.ndarray) -> np.ndarray:
    """Log-sums over all cuts of the passage up to each edge; a plain token scores 0."""
    total = np.full(len(passage.edges), -np.inf)
    total[0] = 0
    ending: dict[int, list[tuple[int, float]]] = {}
    for (i, j), score in zip(passage.spans, scores.tolist(), strict=True):
        ending.setdefault(j, []).append((i, score))
    for j in range(1, len(total)):
        ways = [total[j - 1], *(total[i] + s for i, s in ending.get(j, ()))]
        most = max(ways)
        total[j] = most + np.log(sum(np.exp(x - most) for x in ways)) if len(ways) > 1 else most
    return total


def fit_field(examples: list[tuple[Passage, dict[tuple[int, int], int]]]) -> np.ndarray:
    """Weights by kind and feature, from passages and the kinds of their true spans, by maximum likelihood."""
    weights, grown = np.zeros((len(KINDS), FEATURES)), np.full((len(KINDS), FEATURES), 1e-3)
    weights[:, 0] = -4.0
    random = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for k in random.permutation(len(examples)):
            passage, true = examples[k]
            by_kind = passage.features @ weights.T
            scores = np.logaddexp.reduce(by_kind, axis=1)
            ahead = _forward(passage, scores)
            size = len(passage.edges) - 1
            turned = Passage(passage.edges, [(size - j, size - i) for i, j in passage.spans], passage.features)
            behind = _forward(turned, scores)[::-1]
            first, last = np.array(passage.spans).T
            expected = np.exp(ahead[first] + scores + behind[last] - ahead[-1])[:, None] * np.exp(by_kind - scores[:, None])
            for n, span in enumerate(passage.spans):
                if span in true:
                    expected[n, true[span]] -= 1
            gradient = expected.T @ passage.features + 1e-4 * weights
            grown += gradient**2
            weights -= 0.5 * gradient / np.sqrt(grown)
    return weights


def best_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the spans in the highest-scoring cut of ``text``.

    The best cut up to a token depends only on those up to the few tokens before it,
    so a text of any length needs just these and the spans chosen so far.
    """
    found = []
    for low, high in regions(text):
        # Score and spans, as a linked list, of the best cut up to the present edge and each of the next ones.
        cuts = deque([(0.0, None), *[(-np.inf, None)] * SPAN_TOKENS])
        for passage, starts in _blocks(text, low, high):
            by_kind = passage.features @ weights.T
            kinds, scores = by_kind.argmax(axis=1).tolist(), by_kind.max(axis=1).tolist()
            good: dict[int, list[int]] = {}
            for n, (i, _) in enumerate(passage.spans):
                if scores[n] > 0:
                    good.setdefault(i, []).append(n)
            for i in range(starts):
                score, chosen = plain = cuts[0]
                for n in good.get(i, ()):
                    j = passage.spans[n][1]
                    if score + scores[n] > cuts[j - i][0]:
                        cuts[j - i] = score + scores[n], (chosen, (passage.edges[i], kinds[n], passage.edges[j]))
                cuts.popleft()
                cuts.append((-np.inf, None))
                if plain[0] >= cuts[0][0]:
                    cuts[0] = plain
        chosen, part = cuts[0][1], []
        while chosen:
            chosen, span = chosen
            part.append(span)
        found += part[::-1]
    return found


def _beside(spans: list[tuple[int, int, int]], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The ``spans`` that overlap none of the ``taken`` ones, which are sorted by start."""
    starts, ends = [a for a, _, _ in taken], list(accumulate((b for _, _, b in taken), max))
    before = [bisect_left(starts, b) for _, _, b in spans]
    return [x for x, n in zip(spans, before, strict=True) if not n or ends[n - 1] <= x[0]]


def _with_clues(rows: pa.RecordBatch) -> np.ndarray:
    """The rows whose text has a digit or @ at all."""
    data, offsets = text_bytes(rows.column("text"))
    marks = np.concatenate([[0], np.cumsum((data >= 48) & (data < 58) | (data == 64))])
    return np.flatnonzero(np.diff(marks[offsets]))


def train_private_data(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, sample: int = SAMPLE_PASSAGES) -> np.ndarray:
    """Weights learnt from the pattern matches in ``docs``, which serve as labels.

    At most ``documents`` texts are read, those whose hashed ids come first, and at
    most ``sample`` of their passages are learnt from.
    """
    chosen = docs.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                texts = rows.take(pa.array(_with_clues(rows))).column("text").to_pylist()
                found = []
                for text in texts:
                    last = -1000
                    for clue in _CLUE.finditer(text):
                        if clue.start() - last > 2 * SAMPLE_MARGIN:
                            found.append(text[max(0, clue.start() - SAMPLE_MARGIN) : clue.start() + 2 * SAMPLE_MARGIN])
                        last = clue.end() - 1
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["part"])

    parts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(extract, "part string")
    parts = parts.distinct().orderBy(F.xxhash64("part"), "part").limit(sample).toArrow().column("part").to_pylist()
    examples = []
    for part in parts:
        true = {(a, b): kind for a, kind, b in pattern_spans(part)}
        for passage in passages(part):
            if passage.spans:
                at = {(passage.edges[i], passage.edges[j]): (i, j) for i, j in passage.spans}
                examples.append((passage, {at[x]: kind for x, kind in true.items() if x in at}))
    return fit_field(examples)


def find_private_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, pattern_spans and spans of every row of ``docs`` (doc_id, text).

    Both are arrays of (kind, start, stop) by start, then kind in the order of
    ``KINDS``; positions count code points from 0 and ``stop`` is exclusive.
    ``spans`` are the pattern matches and what the random field adds beside them.
    Null and empty texts have none. Repeated rows and null ids stay; other columns
    are ignored; an empty table gives no rows.
    """
    held = docs.sparkSession.sparkContext.broadcast(weights)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                plain: list[list] = [[] for _ in range(len(rows))]
                every = list(plain)
                some = _with_clues(rows)
                for n, text in zip(some.tolist(), rows.column("text").take(pa.array(some)).to_pylist(), strict=True):
                    base = pattern_spans(text)
                    added = _beside(best_spans(text, held.value), base)
                    name = lambda found: [{"kind": KINDS[k], "start": a, "stop": b} for a, k, b in found]
                    plain[n], every[n] = name(base), name(sorted(base + added))
                columns = [rows.column("doc_id"), *(pa.array(x, pa.list_(span)) for x in (plain, every))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "pattern_spans", "spans"])

    spans = "array<struct<kind: string, start: int, stop: int>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, pattern_spans {spans}, spans {spans}")
