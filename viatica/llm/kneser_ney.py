"""Two interpolated Kneser-Ney language models, one per class, with shared backoff counts.

Independently trained models differ on rare n-grams by chance, and on common words if the classes happen
to differ in language or topic. That noise overwhelms the few discriminative words. An n-gram therefore
uses class-specific counts only if it, or its backoff n-gram, is clearly discriminative. All other
n-grams use the pooled count of both classes in both models.

Highest-order n-grams are deduplicated within each passage, in both training and scoring, because nearby
repetitions add no new evidence and would amplify any estimation error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.llm.words import (
    extend_hashes,
    hash_strings,
    split_words,
    slice_text_batches,
)
from viatica.operators.columns import union_all
from viatica.operators.joins import skew_join
from viatica.scratch import materialize
from viatica.session import register_pickle_by_value

register_pickle_by_value(__name__)

CLASSES = (0, 1)
# Translation table that maps ASCII punctuation and control characters to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_STEM_LENGTH = 5
_PASSAGE_TOKENS = 1024
_START_OF_TEXT = np.uint64(1)


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters. An n-gram is discriminative if its relative document frequency in one class is at
    least ``min_ratio`` times that in the other, with a G-test statistic of at least ``min_evidence``.
    """

    order: int = 2
    discount: float = 0.75
    min_ratio: float = 4.0
    min_evidence: float = 16.0


class HashedTable:
    """Lookup table from 64-bit keys to per-class values, with a default for missing keys."""

    def __init__(self, table: pa.Table, default: float):
        keys, *values = (column.to_numpy() for column in table.columns)
        self._keys = pd.Index(keys)
        self._values = np.column_stack(
            [np.append(column, np.float32(default)) for column in values]
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values.take(self._keys.get_indexer(keys), axis=0)


@dataclass(frozen=True)
class ModelPair:
    order: int
    vocabulary_size: int
    discounted: HashedTable
    backoff: HashedTable

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihoods with shape (classes, texts), and the number of n-grams in each text."""
        text_indices, ngrams = _distinct_ngrams(texts, self.order)
        probs = np.full(
            (len(text_indices), len(CLASSES)), 1 / (self.vocabulary_size + 1)
        )
        for context, ngram in ngrams:
            probs = self.discounted[ngram] + self.backoff[context] * probs
        totals = [
            np.bincount(text_indices, log_probs, len(texts))
            for log_probs in np.log(probs).T
        ]
        return np.array(totals), np.bincount(text_indices, minlength=len(texts))


def fit_model_pair(
    examples: DataFrame, smoothing: Smoothing = Smoothing()
) -> ModelPair:
    """Fit both models on a materialized DataFrame with ``text`` and ``label`` columns.

    The models are collected to the driver and contain up to ``order`` n-grams per training token.
    """
    n_documents = examples.agg(
        *(F.count_if(F.col("label") == c) for c in CLASSES)
    ).first()
    is_discriminative = _is_discriminative(n_documents, smoothing)
    counts = materialize(
        _count_ngrams(examples, smoothing.order).withColumn("own", is_discriminative)
    )
    adjusted = materialize(_with_continuation_counts(counts, smoothing.order))
    totals = (
        adjusted.groupBy("n")
        .agg(F.count("*"), F.sum("both"), *(F.sum(f"count_{c}") for c in CLASSES))
        .collect()
    )
    totals = sorted(totals) or [(1, 0, 0, 0, 0)]

    def get_effective_count(c: int) -> Column:
        scale_factor = F.lit(
            [pooled / max(by_class[c], 1) for _, _, pooled, *by_class in totals]
        )[F.col("n") - 1]
        return (
            F.when(F.col("own"), F.col(f"count_{c}") * scale_factor)
            .otherwise(F.col("both"))
            .alias(f"count_{c}")
        )

    ngrams = adjusted.select("gram", "context", *map(get_effective_count, CLASSES))
    contexts = materialize(
        ngrams.groupBy("context").agg(
            *(F.sum(f"count_{c}").alias(f"total_{c}") for c in CLASSES),
            *(
                F.count_if(F.col(f"count_{c}") > 0).alias(f"followers_{c}")
                for c in CLASSES
            ),
        )
    )
    discount = f"{smoothing.discount}D"
    discounted = skew_join(ngrams, contexts, ["context"]).selectExpr(
        "gram",
        *(
            f"float(greatest(count_{c} - {discount}, 0) / greatest(total_{c}, 1))"
            for c in CLASSES
        ),
    )
    backoff = contexts.selectExpr(
        "context",
        *(
            f"float(coalesce(try_divide({discount} * followers_{c}, total_{c}), 1))"
            for c in CLASSES
        ),
    )
    tables = HashedTable(discounted.toArrow(), default=0), HashedTable(
        backoff.toArrow(), default=1
    )
    return ModelPair(smoothing.order, totals[0][1], *tables)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and each text's offsets into it.

    Words are lowercased and stripped of punctuation. Long words are split into stem and suffix tokens
    so the model generalizes to unseen inflections.
    """
    cleaned = pa.array(
        [
            text.translate(_WORD_BYTES)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        pa.string(),
    )
    words, offsets = split_words(cleaned)
    normalized = pc.utf8_trim(pc.utf8_lower(words.dictionary), "¡¿«»‹›‘’‚“”„…–—")
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH)
    suffixes = pc.utf8_slice_codeunits(normalized, _STEM_LENGTH)
    # Invert suffix hashes so they don't collide with identically spelled words.
    hashes = np.column_stack([hash_strings(stems), ~hash_strings(suffixes)])
    is_token = np.column_stack(
        [pc.binary_length(part).to_numpy() > 0 for part in (stems, suffixes)]
    )
    hashes, is_token = (
        table.take(words.indices.to_numpy(), axis=0).ravel()
        for table in (hashes, is_token)
    )
    return hashes[is_token], np.flatnonzero(is_token).searchsorted(2 * offsets)


def _distinct_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Extract the distinct highest-order n-grams in each passage.

    Returns their text indices and, for each n from 1 to ``order``, the (context, n-gram) hashes of their last n tokens.
    """
    tokens, offsets = _hash_tokens(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    positions = np.arange(len(tokens)) - offsets[text_indices]
    context, ngrams = np.zeros(len(tokens), np.uint64), []
    for lag in range(order):
        if lag:
            context = extend_hashes(
                context,
                np.where(positions >= lag, np.roll(tokens, lag), _START_OF_TEXT),
            )
        ngrams.append(
            (context.view(np.int64), extend_hashes(context, tokens).view(np.int64))
        )
    is_first = _is_first_occurrence(
        offsets[text_indices] + positions // _PASSAGE_TOKENS, ngrams[-1][1]
    )
    return text_indices[is_first], [
        (context[is_first], ngram[is_first]) for context, ngram in ngrams
    ]


def _is_first_occurrence(group_ids: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
    return ~pd.Index(
        extend_hashes(ngrams.view(np.uint64), group_ids.astype(np.uint64))
    ).duplicated()


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Return each n-gram with its ``context``, its backoff n-gram (``shorter``) and its per-class counts."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            text_indices, ngrams = _distinct_ngrams(batch["text"], order)
            label = batch["label"].take(text_indices)
            backoff_ngram = np.zeros(len(text_indices), np.int64)
            for n, (context, ngram) in enumerate(ngrams, 1):
                keys = {
                    "n": np.full(len(text_indices), n, np.int32),
                    "gram": ngram,
                    "context": context,
                    "shorter": backoff_ngram,
                }
                yield pa.record_batch(
                    {
                        **keys,
                        "label": label,
                        "is_first": _is_first_occurrence(text_indices, ngram),
                    }
                )
                backoff_ngram = ngram

    schema = "n int, gram long, context long, shorter long, label int, is_first boolean"
    by_ngram = examples.mapInArrow(extract_ngrams, schema).groupBy(
        "n", "gram", "context", "shorter"
    )
    return by_ngram.agg(
        *(F.expr(f"count_if(label = {c}) AS count_{c}") for c in CLASSES),
        *(
            F.expr(f"count_if(label = {c} AND is_first) AS documents_{c}")
            for c in CLASSES
        ),
    )


def _is_discriminative(n_documents: tuple[int, int], smoothing: Smoothing) -> Column:
    if not all(n_documents):
        return F.lit(False)
    doc_freqs = [F.col(f"documents_{c}") for c in CLASSES]
    rates = [freq / total for freq, total in zip(doc_freqs, n_documents)]
    pooled_rate = sum(doc_freqs) / sum(n_documents)
    g_statistic = 2 * sum(
        F.coalesce(freq * F.ln(rate / pooled_rate), F.lit(0))
        for freq, rate in zip(doc_freqs, rates)
    )
    return (g_statistic >= smoothing.min_evidence) & (
        F.greatest(*rates) >= smoothing.min_ratio * F.least(*rates)
    )


def _with_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Replace lower-order counts with Kneser-Ney continuation counts: the number of distinct preceding tokens."""
    levels = []
    for n in range(1, order + 1):
        level = counts.where(f"n = {n}").withColumn("both", F.expr("count_0 + count_1"))
        if n < order:
            higher_order = counts.where(f"n = {n + 1}").groupBy(
                F.col("shorter").alias("gram")
            )
            class_counts = (
                F.expr(f"count_if(count_{c} > 0) AS count_{c}") for c in CLASSES
            )
            continuations = higher_order.agg(*class_counts, F.expr("count(*) AS both"))
            level = level.drop("count_0", "count_1", "both").join(continuations, "gram")
        if levels:
            discriminative = (
                levels[-1]
                .where("own")
                .selectExpr("gram AS shorter", "true AS inherits")
            )
            level = skew_join(level, discriminative, ["shorter"], "left").withColumn(
                "own", F.expr("own OR inherits IS TRUE")
            )
        levels.append(
            level.select("n", "gram", "context", "own", "both", "count_0", "count_1")
        )
    return union_all(levels)
