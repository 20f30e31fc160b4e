"""The text operators applied to the staged text tables; each job takes (spark, data_dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casametrics.llm import (
    decontamination,
    fill_in_middle,
    language_model,
    lines,
    packing,
    private_data,
    quality,
    search,
    simhash,
    token_alignment,
    token_files,
    toxicity,
    web_archives,
)
from casametrics.session import materialize, shared_dir

TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> F.Column:
    """The document's fold from 0; documents of fold 0 are held out from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code length of every document under a byte-context model of nine tenths of them."""
    docs = _table(spark, data_dir, "documents")
    training = "crc32(cast(cast(doc_id as string) as binary)) % 10 <> 0"
    scored = language_model.score_documents(docs, training)
    return scored.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return decontamination.benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as byte planes, read them back and digest them per document."""
    path = f"{shared_dir(spark)}/casametrics-tokens/{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer_file(), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer_file(), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the smallest document that near-duplicates link it to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is of good quality, by rules learnt from four fifths of the labels."""
    statistics = quality.text_statistics(_table(spark, data_dir, "documents"))
    score = quality.train_quality(statistics, _table(spark, data_dir, "labels").where(_fold(5) != 0))
    scored = statistics.select("doc_id", (_fold(5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def boilerplate_free_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page, without the lines that many pages of its host share."""
    pages = _table(spark, data_dir, "pages").select("page_id", lines.host_of("url").alias("host"), lines.visible_text("html").alias("text"))
    # Stored, as the operator reads the texts three times and markup is slow to remove.
    return lines.drop_boilerplate_lines(materialize(pages), key="page_id", host="host")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, learnt from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, data_dir, "labels").where(_fold(5) != 0))
    scored = toxicity.score_toxicity(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner product."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", search.scaled("embedding").alias("vector"))
    return search.top_inner_products(vectors, "vec_id % 50 = 0", k=5)


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = private_data.find_private_data(docs, private_data.train_private_data(docs))
    listed = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.stop)), ',')"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(pattern_spans, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in private_data.KINDS),
        F.sha2(F.expr(listed.format("pattern_spans")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into web archives, read these back and tell each record's payload size, digest and type."""
    path = f"{shared_dir(spark)}/casametrics-archives/{uuid.uuid4().hex}"
    web_archives.write_archives(_table(spark, data_dir, "pages"), path)
    page = "try_cast(substring_index({}, ':', -1) as long)"
    return web_archives.read_archives(spark, path).where("last").select(
        F.expr(page.format("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr(page.format("refers_to")).alias("refers_to"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of two tokenizers align in every document, and how usual its links are in all documents."""
    docs = _table(spark, data_dir, "documents")
    aligned = token_alignment.align_tokens(docs, _tokenizer_file(), _tokenizer_file(PIECE_TOKENIZER))
    groups = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    # Stored, as the links are first counted and then scored.
    stored = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), groups, "links"))
    scored = token_alignment.score_links(stored, token_alignment.count_links(stored))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill-in-the-middle texts of all documents, with digests of each output and of the text restored from it."""
    restored = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents")))
    digests = [F.sha2(x, 256).alias(name) for x, name in (("output", "output_sha256"), ("text", "restored_sha256"))]
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
