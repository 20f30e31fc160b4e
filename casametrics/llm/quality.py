"""Text quality from a sparse ensemble of rules.

Shallow boosted trees over text statistics propose rules: every path from a root
is a conjunction of limits. A lasso-penalised logistic regression keeps few of
them, and those compile into one Spark column over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casametrics.llm.words import WHITESPACE, split_words, text_bytes, text_slices

#: Learning reads at most so many labelled documents, those whose hashed ids come first.
SAMPLE_DOCUMENTS = 15_000
TREES, DEPTH, CUTS = 40, 3, 24
PENALTY = 0.002

_CLASSES = {
    "upper": range(65, 91),
    "digits": range(48, 58),
    "stops": b".,;:",
    "shouts": b"!?",
    "bars": b"|",
    "symbols": b"#$%&*+/<=>@[\\]^_`{}~",
    "quotes": b"\"'()-",
    "line_ends": b"\n",
    "long_characters": range(194, 245),
}
STATISTICS = ("log_bytes", "word_length", "long_words", "marked_words", "line_words", *(f"{k}_share" for k in _CLASSES))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the ``STATISTICS`` of every text of ``docs``; all are 0 for a null or empty text."""
    lookups = []
    for members in _CLASSES.values():
        lookups.append(np.zeros(256, bool))
        lookups[-1][list(members)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                raw, offsets = text_bytes(rows.column("text"))
                size = np.maximum(np.diff(offsets), 1)
                words = split_words(rows.column("text"), WHITESPACE)
                count = np.maximum(np.diff(words.first), 1)
                length = words.ends - words.starts

                def per_text(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[edges])

                last = words.data[words.ends - 1]
                marked = ~((last >= 97) & (last < 123) | (last >= 128))
                shares = [per_text(lookup[raw], offsets) / size for lookup in lookups]
                columns = [
                    np.log1p(np.diff(offsets)),
                    per_text(length, words.first) / count,
                    per_text(length > 14, words.first) / count,
                    per_text(marked, words.first) / count,
                    np.diff(words.first) / (1 + per_text(raw == 10, offsets)),
                    *shares,
                ]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, columns)], ["doc_id", *STATISTICS])

    schema = "doc_id long, " + ", ".join(f"{x} double" for x in STATISTICS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


@dataclass(frozen=True)
class Rule:
    """A text follows the rule if every (statistic, limit, above) holds; ``weight`` then adds to its log-odds."""

    limits: tuple[tuple[int, float, bool], ...]
    weight: float = 0.0

    def holds(self, x: np.ndarray) -> np.ndarray:
        out = np.ones(len(x), bool)
        for k, limit, above in self.limits:
            out &= (x[:, k] > limit) == above
        return out


def tree_rules(x: np.ndarray, y: np.ndarray) -> list[Rule]:
    """The distinct paths of ``TREES`` boosted trees that predict ``y`` (0 or 1) from ``x``."""
    random, margin, rules = np.random.default_rng(3), np.zeros(len(y)), {}
    cuts = [np.unique(np.quantile(column, np.linspace(0.01, 0.99, CUTS))) for column in x.T]

    def grow(rows: np.ndarray, path: tuple, residual: np.ndarray, curve: np.ndarray) -> None:
        if path:
            rules.setdefault(tuple(sorted(path)))
        best = (1e-3, None)
        if len(path) < DEPTH and len(rows) >= 20:
            r, h = residual[rows], curve[rows]
            whole = r.sum() ** 2 / (h.sum() + 1)
            for k in random.permutation(x.shape[1])[: max(4, x.shape[1] * 2 // 3)]:
                place = np.searchsorted(cuts[k], x[rows, k], side="left")
                low_r = np.cumsum(np.bincount(place, r, len(cuts[k]) + 1))[:-1]
                low_h = np.cumsum(np.bincount(place, h, len(cuts[k]) + 1))[:-1]
                gain = low_r**2 / (low_h + 1) + (r.sum() - low_r) ** 2 / (h.sum() - low_h + 1) - whole
                if gain.max() > best[0]:
                    best = (gain.max(), (int(k), float(cuts[k][gain.argmax()])))
        if best[1] is None:
            margin[rows] += 0.3 * residual[rows].sum() / (curve[rows].sum() + 1)
            return
        k, limit = best[1]
        above = x[rows, k] > limit
        grow(rows[above], (*path, (k, limit, True)), residual, curve)
        grow(rows[~above], (*path, (k, limit, False)), residual, curve)

    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        grow(np.flatnonzero(random.random(len(y)) < 0.7), (), y - p, p * (1 - p))
    return [Rule(x) for x in rules]


def fit_rules(x: np.ndarray, y: np.ndarray) -> tuple[float, list[Rule]]:
    """The intercept and the rules that the lasso keeps, by accelerated proximal gradient steps."""
    if not len(y):
        return 0.0, []
    rules = tree_rules(x, y)
    follows = np.column_stack([np.ones(len(y)), *(r.holds(x) for r in rules)]).astype(np.float32)
    vector = np.ones(follows.shape[1], np.float32)
    for _ in range(15):
        vector = follows.T @ (follows @ (vector / np.linalg.norm(vector)))
    step = 4 * len(y) / (1.05 * float(np.linalg.norm(vector)))
    w = ahead = np.zeros(follows.shape[1])
    t = 1.0
    for _ in range(400):
        gradient = follows.T @ (1 / (1 + np.exp(-(follows @ ahead))) - y) / len(y)
        new = ahead - step * gradient
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * PENALTY, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        w, ahead = new, new + (before - 1) / t * (new - w)
    return float(w[0]), [Rule(r.limits, float(v)) for r, v in zip(rules, w[1:], strict=True) if v]


def compile_rules(intercept: float, rules: list[Rule]) -> Column:
    """The probability of good quality as one Spark column over the ``STATISTICS``."""
    terms = [repr(intercept)]
    for rule in rules:
        limits = " AND ".join(f"{STATISTICS[k]} {'>' if above else '<='} {limit!r}D" for k, limit, above in rule.limits)
        terms.append(f"IF({limits}, {rule.weight!r}D, 0D)")
    return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def train_quality(statistics: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Column:
    """Learn a score from ``labels`` (doc_id, quality) and ``text_statistics`` rows.

    At most ``sample`` documents are read; null labels and ids take no part.
    Without any label every text scores 0.5.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    table = statistics.join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    x = np.column_stack([table.column(k).to_numpy() for k in STATISTICS])
    return compile_rules(*fit_rules(x, table.column("label").to_numpy().astype(float)))
