"""Toxicity scores from logistic regression trained by FTRL-proximal.

Features are hashed words, word pairs and pairs that skip one word, each counted
once per text. Every coordinate has its own learning rate, and the L1 penalty
leaves few weights besides zero, so the model is a small array for every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casametrics.llm.words import PUNCTUATION, mix, split_words, text_slices, word_hashes

BUCKETS = 1 << 20
#: Learning reads at most so many labelled documents, those whose hashed ids come first.
SAMPLE_DOCUMENTS = 8_000
EPOCHS = 10
#: A feature of a single text can gather at most EPOCHS, so twice that keeps learning from memorising texts.
L1, L2 = 2.0 * EPOCHS, 0.1
RATE, SMOOTHING = 2.0, 1.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every word, word pair and skipping pair of ``texts``."""
    words = split_words(pc.utf8_lower(texts.fill_null("")), PUNCTUATION)
    hashes = word_hashes(words)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    texts_of, buckets = [text], [hashes]
    for gap in (1, 2):
        together = np.flatnonzero(text[:-gap] == text[gap:])
        texts_of.append(text[together])
        buckets.append(mix(hashes[together] * np.uint64(2 * gap + 1) + (hashes[together + gap] >> np.uint64(gap))))
    return np.concatenate(texts_of), (np.concatenate(buckets) & np.uint64(BUCKETS - 1)).astype(np.int64)


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights per bucket and the bias; each example is the array of its distinct buckets."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((SMOOTHING + np.sqrt(n[at])) / RATE + L2)

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for k in order.permutation(len(examples)):
            at = np.append(examples[k], BUCKETS)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            grown = n[at] + error * error
            z[at] += error - (np.sqrt(grown) - np.sqrt(n[at])) / RATE * w
            n[at] = grown
    found = weights(slice(None))
    return found[:-1].astype(np.float32), float(found[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> tuple[np.ndarray, float]:
    """Learn from ``labels`` (doc_id, toxic) of ``docs``; null labels and ids take no part.

    At most ``sample`` documents are read. Without any label every text scores 0.5.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                text, bucket = features(rows.column("text"))
                distinct = np.unique(text * BUCKETS + bucket)
                edges = np.searchsorted(distinct, np.arange(len(rows) + 1) * BUCKETS)
                found = [(distinct[a:b] % BUCKETS).astype("<u4").tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("label"), pa.array(found, pa.binary())], ["doc_id", "label", "buckets"])

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        examples = [np.frombuffer(x, "<u4").astype(np.int64) for x in table.column("buckets").to_pylist()]
        weights, bias = fit_ftrl(examples, table.column("label").to_numpy())
        used = np.flatnonzero(weights)
        return pa.table({"bucket": np.append(used, BUCKETS), "weight": np.append(weights[used], bias).astype(np.float64)})

    learnt = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    examples = learnt.mapInArrow(extract, "doc_id long, label int, buckets binary")
    model = examples.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(fit, "bucket long, weight double").toArrow()
    weights = np.zeros(BUCKETS + 1)
    weights[model.column("bucket").to_numpy()] = model.column("weight").to_numpy()
    return weights[:-1].astype(np.float32), float(weights[-1])


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) of every row of ``docs`` (doc_id, text).

    Null and empty texts score the model's bias alone. Repeated rows and null ids
    stay as they are; other columns are ignored; an empty table gives no rows.
    """
    held, bias = docs.sparkSession.sparkContext.broadcast(model[0]), model[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                text, bucket = features(rows.column("text"))
                used = np.flatnonzero(held.value[bucket])
                distinct = np.unique(text[used] * BUCKETS + bucket[used])
                total = bias + np.bincount(distinct // BUCKETS, held.value[distinct % BUCKETS], minlength=len(rows))
                score = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; all columns stay, as do rows with a null doc_id."""
    scores = score_toxicity(docs, train_toxicity(docs, labels))
    rejected = scores.where(F.col("score") >= threshold).select(F.col("doc_id").alias("__rejected_id"))
    return docs.join(rejected, F.col("doc_id") == F.col("__rejected_id"), "left_anti")
