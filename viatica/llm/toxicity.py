"""Score toxicity using a text's log-likelihood ratio between a toxic and a non-toxic language model."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatica.llm.frames import (
    WORD_PATTERN,
    broadcast_model,
    corpus_job,
    keyed_schema,
    lookup_join,
    deduplicate_labels,
    runs_to_storage,
    sanitize_text,
)
from viatica.llm.kneser_ney import CLASSES, ModelPair, Smoothing, fit_model_pair
from viatica.llm.words import slice_text_batches
from viatica.scratch import materialize
from viatica.sizing import repartition_small_input

# Pseudocount for length normalisation: each text gets this many extra tokens that favour neither class.
_NEUTRAL_TOKENS = 30
# Log odds are linear in the log ratio up to about this value and logarithmic beyond, so outliers do not set the scale.
_RATIO_SCALE = 0.01
# Each sampled text counts as at least this many bytes, so the byte limit also bounds the number of texts.
_MIN_SAMPLE_BYTES = 100


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the calibration coefficients that map their per-token log ratio to log odds."""

    pair: Broadcast[ModelPair]
    intercept: float
    slope: float


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_class_bytes: int = 8 * 2**20,
    smoothing: Smoothing = Smoothing(),
) -> ToxicityModel:
    """Fit the model on the ``text`` of documents whose ``doc_id`` has a ``label`` (1 for toxic, 0 for non-toxic).

    Whole texts are randomly sampled, up to ``max_class_bytes`` per class and a quarter of that per text.
    This bounds the size of the model, which is broadcast to every executor. If either class has no
    examples, every document gets the same score: the smoothed fraction of toxic examples.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    with corpus_job(spark):
        sizes = texts.groupBy("doc_id").agg(
            F.expr(f"sum(greatest(octet_length(text), {_MIN_SAMPLE_BYTES})) AS size")
        )
        labelled = materialize(sizes.join(deduplicate_labels(labels), "doc_id"))
        class_counts = np.array(
            labelled.agg(*(F.count_if(F.col("label") == c) for c in CLASSES)).first()
        )
        sample = materialize(_sample_classes(labelled, max_class_bytes))
        examples = repartition_small_input(
            materialize(
                _deduplicate_examples(lookup_join(texts, sample, ["doc_id"], "inner"))
            )
        )
        model_pair = broadcast_model(spark, fit_model_pair(examples, smoothing))
        ratios = _log_ratios(examples, "label", model_pair).toPandas()
    margins = np.arcsinh(ratios["log_ratio"].to_numpy() / _RATIO_SCALE)
    return ToxicityModel(
        model_pair, *_calibrate(margins, ratios["label"].to_numpy(int), class_counts)
    )


@runs_to_storage
def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full ``text``, returning ``doc_id``, a ``score`` from 0 to 1 and the per-token ``log_ratio``.

    Null or empty text has a log ratio of 0. Ids pass through unchanged, and other columns are ignored.
    """
    ratios = _log_ratios(
        documents.select("doc_id", sanitize_text().alias("text")), "doc_id", model.pair
    )
    log_odds = model.intercept + model.slope * F.asinh(
        F.col("log_ratio") / _RATIO_SCALE
    )
    return ratios.select(
        "doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"), "log_ratio"
    )


def _sample_classes(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Hash each class into buckets of about 1% of ``max_bytes``, then take buckets in order up to that limit."""
    eligible = labelled.where(F.col("size") <= max_bytes / 4)
    totals = eligible.agg(
        *(F.sum(F.when(F.col("label") == c, F.col("size"))) for c in CLASSES)
    ).first()
    n_buckets = F.lit([1 + 100 * (total or 0) // max_bytes for total in totals])[
        F.col("label")
    ]
    bucketed = eligible.withColumn("lot", F.pmod(F.xxhash64("doc_id"), n_buckets))
    sizes = np.zeros((len(CLASSES), 200), np.int64)
    for label, bucket, size in (
        bucketed.where(F.col("lot") < sizes.shape[1])
        .groupBy("label", "lot")
        .sum("size")
        .collect()
    ):
        sizes[label, bucket] = size
    n_selected = (sizes.cumsum(axis=1) <= max_bytes).sum(axis=1)
    return bucketed.where(
        F.col("lot") < F.lit(n_selected.tolist())[F.col("label")]
    ).select("doc_id", "label")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one ``text`` per ``label`` and MinHash of five-word shingles, removing exact and most near duplicates.

    Otherwise every word of a heavily duplicated text would appear predictive of its class.
    """
    shingles = "transform(sequence(1, greatest(size(words) - 4, 1)), start -> xxhash64(slice(words, start, 5)))"
    tokenized = examples.withColumn(
        "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    return (
        tokenized.groupBy("label", F.array_min(F.expr(shingles)))
        .agg(F.min("text").alias("text"))
        .select("label", "text")
    )


def _log_ratios(
    texts: DataFrame, key: str, model_pair: Broadcast[ModelPair]
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            (non_toxic, toxic), lengths = model_pair.value.log_likelihoods(
                batch["text"]
            )
            yield pa.record_batch(
                {
                    key: batch[key],
                    "log_ratio": (toxic - non_toxic) / (lengths + _NEUTRAL_TOKENS),
                }
            )

    return texts.mapInArrow(score_batches, keyed_schema(texts, key, "log_ratio double"))


def _calibrate(
    margins: np.ndarray, labels: np.ndarray, class_counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with Newton's method, reweighting the sample to the true class proportions."""
    sample_counts = np.bincount(labels, minlength=len(CLASSES))
    if not sample_counts.all():
        return float(np.log((class_counts[1] + 1) / (class_counts[0] + 1))), 0.0
    weights = (class_counts / class_counts.sum() / sample_counts)[labels]
    targets = np.where(
        labels == 1, 1 - 1 / (sample_counts[1] + 2), 1 / (sample_counts[0] + 2)
    )
    features = np.column_stack([np.ones(len(margins)), margins])
    coefficients = np.zeros(2)
    ridge = 1e-6
    for _ in range(100):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = features.T * (
            weights * probabilities * (1 - probabilities)
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian,
            features.T @ (weights * (targets - probabilities)) - ridge * coefficients,
        )
        coefficients += step
        if np.abs(step).max() < 1e-8:
            return float(coefficients[0]), float(coefficients[1])
    raise ArithmeticError("The calibration of toxicity scores did not converge.")
