"""Exact quantiles and ranks for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module instead
aggregates rows into a histogram and splits its values into buckets about 0.1% wide. Only a group's
bucket totals are processed by a single task: fewer than 90,000 for any bigint or monetary amount, and
1.5 million for any double. Values are then ranked within their bucket, and a quantile reads only the
buckets that contain its position. Regardless of row count, a bucket has at most 100 distinct amounts
near $1,000, and a million distinct populations near a billion.

Decimal inputs produce decimal quantiles, so comparisons against them are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viatica.functions.missing import all_not_null
from viatica.operators.columns import melt
from viatica.scratch import materialize

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, **MEDIAN, "q3": 0.75}

# Monotonically non-decreasing in the value; 710 exceeds the logarithm of every finite double. The coalesce
# makes it non-nullable so that Spark infers no filter from it, which would prevent reuse of the histogram.
_BUCKET_EXPR = "coalesce(if(value < 0, -1, 1) * floor(1024 * least(log1p(abs(double(value))), 710)), 0)"


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count rows per group and distinct value as ``n_rows``, excluding null or NaN values and null group keys."""
    values_df = df.select(*group_cols, F.col(value_col).alias("value")).filter(
        all_not_null(*group_cols, "value")
    )
    if dict(values_df.dtypes)["value"] in ("float", "double"):
        values_df = values_df.filter("NOT isnan(value)")
    return values_df.groupBy(*group_cols, "value").agg(F.expr("count(*) AS n_rows"))


def rank_values(histogram_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``n_below`` (rows in the group with a lower value) and ``n`` (group size) to a histogram."""
    return _rank_in_buckets(histogram_df, group_cols, wanted="true")


def compute_quantiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's size ``n`` and named quantiles, linearly interpolated at position ``p * (n - 1)``."""
    positions = map(_position, probabilities.values())
    bucket_filter = " OR ".join(
        f"(_before <= {upper_rank} AND {lower_rank} < _before + _size)"
        for lower_rank, upper_rank, _ in positions
    )
    return interpolate_quantiles(
        _rank_in_buckets(histogram_df, group_cols, bucket_filter),
        group_cols,
        probabilities,
    )


def interpolate_quantiles(
    ranked_df: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Interpolate the named quantiles from the output of ``rank_values``."""

    def build_quantile_expr(p: float) -> Column:
        lower_rank, upper_rank, fraction = _position(p)
        low, high = (
            f"max(if(n_below <= {rank}, value, NULL))"
            for rank in (lower_rank, upper_rank)
        )
        return _interpolate_linear(low, high, fraction)

    return ranked_df.groupBy(*group_cols, "n").agg(
        *(build_quantile_expr(p).alias(name) for name, p in probabilities.items())
    )


def compute_column_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles of several columns in one pass, with one row per group and ``measure`` that has values."""
    measure_keys = [*group_cols, "measure"]
    return compute_quantiles(
        build_histogram(melt(df, group_cols, columns), measure_keys, "value"),
        measure_keys,
        probabilities,
    )


def compute_column_medians(
    df: DataFrame, group_cols: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Return each group's size ``n`` and exact medians for ``{name: column}``, using only complete rows.

    Each column is ranked independently, in its own data type.
    """
    complete_df = materialize(df.select(*group_cols, *columns.values()).dropna())
    median_dfs = (
        compute_quantiles(
            build_histogram(complete_df, group_cols, column), group_cols, {name: 0.5}
        )
        for name, column in columns.items()
    )
    return reduce(
        lambda acc, median_df: acc.join(median_df, [*group_cols, "n"]), median_dfs
    )


def compute_global_quantiles(
    df: DataFrame, quantile_specs: Mapping[str, tuple[str, float]]
) -> dict[str, Column]:
    """Return ungrouped quantiles for ``{name: (column, p)}`` as literals, null if a column has no values.

    All columns are processed in one pass, and one row per column is collected to the driver. The
    resulting literals can be added to every row without a join.
    """
    columns = sorted({column for column, _ in quantile_specs.values()})
    summary_df = compute_column_quantiles(
        df, [], columns, {name: p for name, (_, p) in quantile_specs.items()}
    )
    quantiles_by_column = {row.measure: row.asDict() for row in summary_df.collect()}
    return {
        name: F.lit(quantiles_by_column.get(column, {}).get(name))
        for name, (column, _) in quantile_specs.items()
    }


def _position(p: float) -> tuple[str, str, str]:
    """Return exact SQL expressions for the floor, ceiling and fractional part of ``p * (n - 1)``."""
    if not 0 <= p <= 1 or round(p, 6) != p:
        raise ValueError(
            f"A quantile must lie between 0 and 1 and have at most six decimals, not {p}."
        )
    digits = next(digits for digits in range(1, 7) if round(p, digits) == p)
    scale = 10**digits
    scaled = f"{round(p * scale)} * (n - 1)"
    fraction = (
        f"cast({scaled} % {scale} * 1e-{digits}BD AS decimal({digits}, {digits}))"
    )
    return f"({scaled}) div {scale}", f"({scaled} + {scale - 1}) div {scale}", fraction


def _interpolate_linear(low: str, high: str, fraction: str) -> Column:
    return F.expr(f"if({low} = {high}, {low}, {low} + {fraction} * ({high} - {low}))")


def _rank_in_buckets(
    histogram_df: DataFrame, group_cols: Sequence[str], wanted: str
) -> DataFrame:
    """Rank values in buckets matching ``wanted``, a SQL predicate on row count ``_size`` and offset ``_before``."""
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = Window.partitionBy(*group_cols)
    running_bucket_window = group_window.orderBy("_band").rowsBetween(*cumulative_frame)
    running_value_window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy("value")
        .rowsBetween(*cumulative_frame)
    )

    bucketed_df = histogram_df.withColumn("_band", F.expr(_BUCKET_EXPR))
    bucket_totals_df = (
        bucketed_df.groupBy(*group_cols, "_band")
        .agg(F.sum("n_rows").alias("_size"))
        .withColumn(
            "_before", F.sum("_size").over(running_bucket_window) - F.col("_size")
        )
        .withColumn("n", F.sum("_size").over(group_window))
        .filter(wanted)
    )
    # A sort-merge join produces the partitioning that the window needs, which saves a shuffle.
    return (
        bucketed_df.join(bucket_totals_df.hint("merge"), [*group_cols, "_band"])
        .withColumn("_through", F.sum("n_rows").over(running_value_window))
        .select(
            *group_cols,
            "value",
            "n_rows",
            F.expr("_before + _through - n_rows AS n_below"),
            "n",
        )
    )
