"""Turns raw documents into packed training sequences, one stored stage after another.

Every stage reads what the one before it wrote, so a lost executor costs no more
than its tasks. A run that was stopped goes on after the last stage that was
written whole, as long as the input tables are the same. ``documents``, ``labels`` and ``benchmark`` are the
staged tables of ``sf_dir``.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casametrics.llm import decontamination, lines, packing, simhash, toxicity
from casametrics.llm.jobs import TOKENIZER
from casametrics.plans.store import TableStore, input_fingerprint
from casametrics.session import shared_dir


#: Workers keep what they remember from stage to stage, so packing remembers less than it does by itself.
CACHED_PIECES = 1 << 18


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity model accepts."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document without the lines that many documents of its source share."""
    cleaned = lines.drop_boilerplate_lines(docs, key="doc_id", host="source")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    return simhash.keep_first_of_component(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), end_id=1, cached_pieces=CACHED_PIECES)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


# Part of every stored stage's version; raise it when a stage decides differently.
STAGE_LOGIC = 1


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each is stored in the shared folder and reused from there."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    others = [spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("labels", "benchmark")]
    version = input_fingerprint(spark, docs, *others, extra=("corpus", STAGE_LOGIC))
    store = TableStore(spark, f"{shared_dir(spark)}/casametrics-corpus")
    for name, stage in STAGES:
        docs = store.write(name, version, partial(stage, spark, docs, sf_dir))
    return docs
