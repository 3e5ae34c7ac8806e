"""Queries that run each corpus operator with production settings on the Parquet tables under a location.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.llm import (
    curriculum,
    jaccard_join,
    packing,
    quality_rules,
    url_filter,
    warc,
)
from viatica.llm.embedding_dedup import near_duplicate_vectors
from viatica.llm.frames import runs_to_storage
from viatica.llm.quality_classifier import fit_quality_model
from viatica.llm.toxicity import fit_toxicity_model, score_toxicity
from viatica.operators.ordering import add_row_numbers
from viatica.scratch import materialize, create_scratch_folder
from viatica.sizing import repartition_small_input
from viatica.sources.store import Store

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Classifiers predict label 1 for scores at or above this threshold.
SCORE_THRESHOLD = 0.3


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _read_documents(spark: SparkSession, location: str) -> DataFrame:
    return repartition_small_input(read_table(spark, location, "documents"))


def vector_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group within its label, at cosine similarity >= 0.93."""
    return near_duplicate_vectors(read_table(spark, location, "embeddings"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's measurements, failure bits, and results under the base and standard policies."""
    ledger = quality_rules.apply_policy(
        quality_rules.build_ledger(_read_documents(spark, location))
    )
    measurements = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality_rules.BASE.keeps()).alias("base_failed")
    return ledger.select(
        "doc_id", *measurements, base_failed, "kept", "failure_bits", "policy"
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's probability of being good quality, holding one of five folds out of training."""
    held_out = _in_fold(0, of=5)
    measurements = quality_rules.build_ledger(
        _read_documents(spark, location), rules=()
    )
    model = fit_quality_model(
        measurements, _read_training_labels(spark, location, "quality", held_out)
    )
    return _scores_to_predictions(model.score(measurements), held_out)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding one of four folds out of training."""
    held_out = _in_fold(2, of=4)
    labels = _read_training_labels(spark, location, "toxic", held_out)
    model = fit_toxicity_model(read_table(spark, location, "documents"), labels)
    return _scores_to_predictions(
        score_toxicity(_read_documents(spark, location), model), held_out
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, location: str, column: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, location, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(column).alias("label"))
    )


def _scores_to_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= SCORE_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def archived_pages(
    spark: SparkSession, location: str, archive: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive (a scratch folder by default), read it back and summarize each record."""
    folder = archive or create_scratch_folder(spark, "archive")
    warc.write_archive(read_table(spark, location, "pages"), folder)
    summary = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = materialize(
        warc.read_archive(spark, folder).withColumns(summary).drop("payload", "url")
    )
    return warc.resolve_revisits(records, *summary).select(
        "page_id", *summary, "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. If no rule matches, block hosts whose name contains an unwanted word."""
    pages = read_table(spark, location, "pages")
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_filter.judge_urls(pages, rules, url_filter.build_host_blocklist(pages))


def pack_documents(
    documents: DataFrame, tokenizer_dir: str | None = None, **options
) -> DataFrame:
    """Pack documents into 4096-token sequences. Return each piece's placement, with a checksum instead of its ids.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable. ``options`` are passed to ``pack_pieces``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = packing.tokenize_and_chunk(documents, tokenizer_file, END_OF_DOCUMENT)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), **options
    )


@runs_to_storage
def pack_stream(
    stream: DataFrame, tokenizer_dir: str | None = None, **options
) -> DataFrame:
    """Return each piece with its token ``ids`` and placement, assigning sequence ids in input row order.

    Use ``packing.assemble_sequences`` to get one row per sequence. Arguments are the same as for ``pack_documents``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    keyed = stream.select(
        F.struct(packing.stream_order(stream).alias("turn"), "doc_id").alias("doc_id"),
        "text",
    )
    pieces = packing.tokenize_and_chunk(
        repartition_small_input(keyed), tokenizer_file, END_OF_DOCUMENT
    )
    pieces = materialize(pieces.withColumn("key", F.monotonically_increasing_id()))
    # Packing only needs lengths, so keep the token ids out of its shuffles and join them back afterwards.
    placements = packing.pack_pieces(pieces.drop("ids"), order="doc_id.turn", **options)
    flattened = pieces.withColumn("doc_id", F.col("doc_id.doc_id"))
    return flattened.join(
        placements.select("key", "sequence_id", "offset"), "key"
    ).drop("key")


def packed_pieces(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of every document piece."""
    return pack_documents(_read_documents(spark, location), tokenizer_dir)


def source_schedules(documents: DataFrame) -> DataFrame:
    """Build linear weight schedules that start equal and average to ``SOURCE_WEIGHTS``. A null source sorts last."""
    sources = documents.select(F.col("source").cast("string")).distinct()
    idx = (F.col("number") - 1) % len(SOURCE_WEIGHTS)
    weights = curriculum.linear_schedule(
        F.lit(list(SOURCE_WEIGHTS))[idx.cast("int")], start=1.5 * min(SOURCE_WEIGHTS)
    )
    return add_row_numbers(sources, [F.asc_nulls_last("source")], "number").select(
        "source", weights.alias("weights")
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, and its copies' positions and training order."""
    schedules = source_schedules(read_table(spark, location, "documents"))
    plan = curriculum.plan_curriculum(_read_documents(spark, location), schedules)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "positions",
        "turns",
    )


def text_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and Jaccard similarity >= 0.8."""
    return jaccard_join.near_duplicate_groups(_read_documents(spark, location))
