"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes all rows of ``docs``. All but the last preserve
the input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viatica.llm import curriculum, jaccard_join, quality_rules, queries, secret_scan
from viatica.llm.frames import runs_to_storage
from viatica.sizing import repartition_small_input


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the standard quality policy. Null and empty texts are dropped as too short."""
    return quality_rules.keep_passing(repartition_small_input(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, and deduplicate identical rows."""
    return jaccard_join.deduplicate_by_similarity(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets without dropping rows. ``n_chars`` is recomputed only when the text changes."""
    return secret_scan.redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights, returning rows in training order."""
    return curriculum.mix_documents(docs, queries.source_schedules(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks, with their token ids, into sequences that follow the training order.

    Each copy of a document is packed independently.
    """
    return queries.pack_stream(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage writes Parquet that the next one reads."""
    apply_stage = runs_to_storage(lambda docs, stage: stage(spark, docs, sf_dir))
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = apply_stage(docs, stage)
    return docs
