"""Per-group correlation and least-squares regression between two columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.functions.missing import all_not_null
from viatica.operators.joins import skew_join
from viatica.operators.quantiles import build_histogram, rank_values
from viatica.scratch import materialize
from viatica.session import run_concurrently


def compute_correlations(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Compute ``n``, ``pearson`` and ``spearman`` per group, over rows where both values are non-null.

    Ties get their average rank. Ranks are computed per distinct value and then joined back,
    so the input rows are never sorted.
    """
    non_null_df = df.select(*group_cols, x, y).filter(all_not_null(x, y))

    def compute_ranks(value_col: str, rank_col: str) -> DataFrame:
        ranked_df = rank_values(
            build_histogram(non_null_df, group_cols, value_col), group_cols
        )
        return materialize(
            ranked_df.selectExpr(
                *group_cols,
                f"value AS `{value_col}`",
                f"n_below + (n_rows + 1) / 2 AS {rank_col}",
            )
        )

    x_ranks_df, y_ranks_df = run_concurrently(
        df.sparkSession,
        lambda: compute_ranks(x, "_x_rank"),
        lambda: compute_ranks(y, "_y_rank"),
    )
    pairs_df = skew_join(
        skew_join(non_null_df, y_ranks_df, [*group_cols, y]),
        x_ranks_df,
        [*group_cols, x],
    )
    return pairs_df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        _pearson(x, y).alias("pearson"),
        _pearson("_x_rank", "_y_rank").alias("spearman"),
    )


def fit_least_squares(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Regress y on x per group in one aggregation, returning ``n``, ``intercept``, ``slope`` and ``r_squared``.

    The last three are null if x is constant. ``r_squared`` is also null if y is constant.
    """
    slope = F.when(_is_non_constant(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    return (
        df.filter(all_not_null(x, y))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"),
            (
                F.avg(F.col(y).cast("double")) - slope * F.avg(F.col(x).cast("double"))
            ).alias("intercept"),
            slope.alias("slope"),
            F.pow(_pearson(x, y), 2).alias("r_squared"),
        )
    )


def _is_non_constant(column: str) -> Column:
    """Check that min < max, because the floating-point variance of a constant column may be nonzero."""
    return F.min(column) < F.max(column)


def _pearson(x: str, y: str) -> Column:
    """Return Pearson's r, clamped to [-1, 1] against rounding error, or null if either column is constant."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        _is_non_constant(x) & _is_non_constant(y),
        F.least(F.greatest(correlation, F.lit(-1.0)), F.lit(1.0)),
    )
