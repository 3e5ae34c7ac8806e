"""Box-plot statistics per group, computed from a histogram (see ``quantiles.build_histogram``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.operators.columns import union_all
from viatica.operators.joins import skew_join
from viatica.operators.ordering import add_row_numbers
from viatica.operators.quantiles import (
    QUARTILES,
    interpolate_quantiles,
    compute_quantiles,
    rank_values,
)
from viatica.scratch import materialize

_FENCE_EXPRESSIONS = (
    "q1 - 1.5 * (q3 - q1) AS fence_low",
    "q3 + 1.5 * (q3 - q1) AS fence_high",
)
_WITHIN_FENCES = "value BETWEEN fence_low AND fence_high"


def compute_iqr_fences(histogram_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's ``n``, quartiles, and the fences 1.5 * IQR below Q1 and above Q3."""
    return compute_quantiles(histogram_df, group_cols, QUARTILES).selectExpr(
        "*", *_FENCE_EXPRESSIONS
    )


def outlier_side(value_col: str) -> Column:
    """Return 'low' or 'high' for a value strictly outside its row's fences, otherwise null."""
    return F.expr(
        f"CASE WHEN `{value_col}` < fence_low THEN 'low' WHEN `{value_col}` > fence_high THEN 'high' END"
    )


def box_summary(histogram_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ``compute_iqr_fences`` columns plus whiskers and ``n_outliers``.

    A whisker extends to the most extreme value within the fences, but never ends inside the box.
    """
    fences_df = compute_iqr_fences(histogram_df, group_cols)
    return (
        skew_join(histogram_df, fences_df, group_cols)
        .groupBy(*fences_df.columns)
        .agg(
            F.expr(
                f"least(q1, min(value) FILTER (WHERE {_WITHIN_FENCES})) AS whisker_low"
            ),
            F.expr(
                f"greatest(q3, max(value) FILTER (WHERE {_WITHIN_FENCES})) AS whisker_high"
            ),
            F.expr(f"sum(if({_WITHIN_FENCES}, 0, n_rows)) AS n_outliers"),
        )
    )


def rank_by_median(
    summary_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Rank groups from 1 by descending ``median``, breaking ties by group key."""
    return add_row_numbers(
        summary_df, [F.desc("median"), *group_cols], output_col
    ).select(*summary_df.columns, output_col)


def remove_outliers_iteratively(
    histogram_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Remove each group's outliers and recompute its fences until no outliers remain.

    Returns ``passes`` (iterations that removed rows), ``n_kept``, ``n_removed`` and the ``lowest``,
    ``highest`` and ``median`` of the remaining values. These always form a contiguous range of the
    sorted values, so ranking happens once and each iteration only updates the range bounds.
    """
    ranked_df = materialize(
        rank_values(histogram_df, group_cols).withColumnRenamed("n", "n_all")
    )
    bounds_df = ranked_df.filter("n_below = 0").selectExpr(
        *group_cols, "0L AS passes", "0L AS start", "n_all AS n"
    )
    in_bounds = "n_below >= start AND n_below < start + n"
    state_cols = [*group_cols, "passes", "start"]
    converged_dfs = []
    while True:
        remaining_df = skew_join(ranked_df, bounds_df, group_cols).filter(in_bounds)
        quartiles_df = interpolate_quantiles(
            remaining_df.withColumn("n_below", F.expr("n_below - start")),
            state_cols,
            QUARTILES,
        )
        trimmed_df = materialize(
            skew_join(
                ranked_df, quartiles_df.selectExpr("*", *_FENCE_EXPRESSIONS), group_cols
            )
            .filter(f"{in_bounds} AND {_WITHIN_FENCES}")
            .groupBy(*state_cols, "n", "n_all", "median")
            .agg(
                F.expr("min(n_below) AS next_start"),
                F.expr("sum(n_rows) AS n_kept"),
                F.expr("min(value) AS lowest"),
                F.expr("max(value) AS highest"),
            )
        )
        converged_dfs.append(trimmed_df.filter("n_kept = n"))
        bounds_df = trimmed_df.filter("n_kept < n").selectExpr(
            *group_cols, "passes + 1 AS passes", "next_start AS start", "n_kept AS n"
        )
        if bounds_df.isEmpty():
            return union_all(converged_dfs).selectExpr(
                *group_cols,
                "passes",
                "n_kept",
                "n_all - n_kept AS n_removed",
                "lowest",
                "highest",
                "median",
            )
