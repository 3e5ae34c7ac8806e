"""A linear model with an offset per category, fitted by aggregation and applied by joins.

One-hot regression needs all categories in every task's memory, and countries grow with the data.
Here only the few numeric coefficients leave the cluster. The offsets stay tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.operators.joins import skew_join
from viatica.scratch import materialize


@dataclass(frozen=True)
class AdditiveModel:
    """``linear`` plus one offset per category column, kept within the range of the training labels."""

    linear: Column
    offsets: Mapping[str, DataFrame]
    lowest: float | None
    highest: float | None

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a finite prediction, also for null and unseen inputs. It is null only if nothing was learned."""
        scored = rows.withColumn(name, self.linear)
        for category, offsets in self.offsets.items():
            scored = skew_join(scored, offsets, [category], "left")
            scored = scored.withColumn(
                name, F.expr(f"`{name}` + coalesce(_offset, 0)")
            ).drop("_offset")
        return scored.withColumn(
            name, F.least(F.greatest(name, F.lit(self.lowest)), F.lit(self.highest))
        )


def fit_additive_model(
    rows: DataFrame,
    label: str,
    numbers: Sequence[str],
    categories: Mapping[str, float],
    weight: str = "1D",
) -> AdditiveModel:
    """Fit ``label`` by weighted least squares on ``numbers``, then fit each category to what is left.

    ``categories`` maps a column to its prior weight: a category with that much weight of its own
    gets half of its mean residual, so thinly observed ones stay near zero. ``weight`` is SQL.
    """
    labelled = rows.filter(F.isnotnull(label))
    training = materialize(
        labelled.selectExpr(label, *numbers, *categories, f"{weight} AS _weight")
    )
    lowest, highest, *means = training.agg(
        F.min(label), F.max(label), *map(F.avg, numbers)
    ).first()
    if lowest is None:
        return AdditiveModel(F.lit(None).cast("double"), {}, None, None)

    # A missing number counts as average, and its absence gets a coefficient of its own.
    terms = ["1D"]
    for name, mean in zip(numbers, means):
        terms += [
            f"coalesce(`{name}` - {mean or 0.0!r}D, 0D)",
            f"double(`{name}` IS NULL)",
        ]
    linear = _fit_least_squares(training, terms, label)
    offsets = _fit_offsets(
        training.withColumn("_residual", F.col(label) - linear), categories
    )
    return AdditiveModel(linear, offsets, lowest, highest)


def _fit_least_squares(rows: DataFrame, terms: Sequence[str], label: str) -> Column:
    """Sum the normal equations on the cluster and solve the small system. Redundant terms do no harm."""
    columns = [*terms, f"`{label}`"]
    design = rows.selectExpr(
        "_weight", *(f"{term} AS t{index}" for index, term in enumerate(columns))
    )
    upper = np.triu_indices(len(columns))
    sums = design.selectExpr(
        *(f"sum(_weight * t{i} * t{j})" for i, j in zip(*upper))
    ).first()
    products = np.zeros((len(columns), len(columns)))
    products[upper] = products.T[upper] = sums
    coefficients = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-12)[
        0
    ].tolist()
    return F.expr(
        " + ".join(
            f"{coefficient!r}D * {term}"
            for coefficient, term in zip(coefficients, terms)
        )
    )


def _fit_offsets(
    residuals: DataFrame, categories: Mapping[str, float]
) -> dict[str, DataFrame]:
    """Let each category in turn explain what the ones before it left, working on sums per combination."""
    sums = F.expr("sum(_weight) AS weight"), F.expr(
        "sum(_weight * _residual) AS unexplained"
    )
    cells = materialize(residuals.groupBy(*categories).agg(*sums))
    offsets = {}
    for category, prior in categories.items():
        offset = F.expr(f"sum(unexplained) / (sum(weight) + {prior}) AS _offset")
        offsets[category] = materialize(cells.groupBy(category).agg(offset))
        cells = (
            skew_join(cells, offsets[category], [category], "left")
            .withColumn(
                "unexplained", F.expr("unexplained - weight * coalesce(_offset, 0)")
            )
            .drop("_offset")
        )
    return offsets
