"""Quality classifier using regularised quadratic discriminant analysis on document statistics.

Each class is modelled as a Gaussian over the features. Its covariance is shrunk towards the pooled
covariance and then towards a diagonal, following Friedman, "Regularized Discriminant Analysis" (1989),
so a feature with zero variance within a class does not make it singular. Fitting takes one aggregation
over the labelled rows. The Cholesky factors are then inlined into a column expression, so scoring needs
neither a Python UDF nor a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.llm.frames import deduplicate_labels

# SQL expressions over the columns of ``measure``. The additive constants smooth the ratios for very short texts.
FEATURE_EXPRESSIONS = {
    "length": "log1p(n_words)",
    "word_length": "ln((word_chars + 100) / (n_words + 20))",
    "symbols": "log1p(20 * n_symbols / (n_words + 1))",
    "capitals": "n_capitals / (word_chars + 20)",
    "digits": "tanh(100 * n_digits / (word_chars + 100))",
    "repeated_lines": "tanh(20 * n_dup_lines / (n_lines + 3))",
    "repeated_runs": "pow(n_repeat_words / (n_words + 10), 4)",
    "repeated_words": "(n_words - n_distinct_words) / (n_words + 20)",
}


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: its prior, mean, and the lower Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    @cached_property
    def log_density(self) -> Column:
        """The log prior plus the log density of the ``statistics`` column, up to a constant shared by all classes."""
        whitening = np.linalg.inv(self.cholesky)
        whitened = [
            " + ".join(
                [
                    f"{-row @ self.mean:.17e}",
                    *(f"{row[j]:.17e} * statistics[{j}]" for j in range(i + 1)),
                ]
            )
            for i, row in enumerate(whitening)
        ]
        mahalanobis = F.expr(
            " + ".join(f"pow({component}, 2)" for component in whitened)
        )
        return (
            math.log(self.prior)
            - float(np.log(np.diag(self.cholesky)).sum())
            - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def score(self, measurements: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row of ``measurements``.

        Empty texts are scored like any other. ``doc_id`` passes through unchanged.
        """
        log_odds = self.good.log_density - self.poor.log_density
        return _extract_features(measurements).select(
            "doc_id", (1 / (1 + F.exp(-log_odds))).alias("score")
        )


def fit_quality_model(
    measurements: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on the quality ledger rows whose ``doc_id`` has a ``label`` (1 for good, 0 for poor).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the overall
    variances by ``shrinkage``, which must be positive. Duplicate rows count as separate examples. If either
    class has no examples, every document gets the same score: the smoothed fraction of good examples.
    """
    dim = len(FEATURE_EXPRESSIONS) + 1
    upper_indices = np.triu_indices(dim)
    product_sums = ", ".join(f"sum(x[{i}] * x[{j}])" for i, j in zip(*upper_indices))
    examples = _extract_features(measurements).join(
        deduplicate_labels(labels), "doc_id"
    )
    by_label = examples.selectExpr(
        "label", "array_prepend(statistics, 1D) AS x"
    ).groupBy("label")
    # With a 1 prepended to the features, each class's moment matrix holds its count, sums and sums of products.
    moments = np.zeros((2, dim, dim))
    for label, values in by_label.agg(F.expr(f"array({product_sums})")).collect():
        moments[label][upper_indices] = moments[label].T[upper_indices] = values

    counts = moments[:, 0, 0]
    overall_stats = _mean_and_covariance(moments.sum(axis=0))
    class_stats = [
        _mean_and_covariance(class_moments) if counts.all() else overall_stats
        for class_moments in moments
    ]
    priors = (counts + 1) / (counts.sum() + 2)
    pooled = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, class_stats)
    )
    diagonal = np.diag(np.maximum(np.diag(overall_stats[1]), 1e-4))

    def regularise(covariance: np.ndarray) -> np.ndarray:
        return (1 - shrinkage) * (
            (1 - pooling) * covariance + pooling * pooled
        ) + shrinkage * diagonal

    return QualityModel(
        *(
            Gaussian(prior, mean, np.linalg.cholesky(regularise(cov)))
            for prior, (mean, cov) in zip(priors, class_stats)
        )
    )


def _extract_features(measurements: DataFrame) -> DataFrame:
    return measurements.selectExpr(
        "doc_id", f"array({', '.join(FEATURE_EXPRESSIONS.values())}) AS statistics"
    )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
