"""Row-wise arithmetic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_sum(*columns: str) -> Column:
    """Return the sum of the columns, or null if any is null. The sum is exact for decimals."""
    return F.expr(" + ".join(f"`{name}`" for name in columns))


def row_mean(*columns: str) -> Column:
    """Return the mean of the non-null columns, or null if all are null."""
    sum_expr = " + ".join(f"coalesce(`{name}`, 0)" for name in columns)
    count_expr = " + ".join(f"int(`{name}` IS NOT NULL)" for name in columns)
    return F.try_divide(F.expr(sum_expr), F.expr(count_expr))


def round_half_even(value: Column | str) -> Column:
    """Round to the nearest integer, with ties to even (banker's rounding) to avoid bias."""
    return F.bround(value, 0).cast("bigint")


def to_cents(price_col: str) -> Column:
    """A double as decimal(10,2), rounded half away from zero as it is written, or null if it does not fit.

    Spark's cast does that by printing the double, which is slow. It only matters near a half cent,
    as for 1.005, whose double is slightly less. All other prices are rounded by arithmetic.
    """
    cents = f"rint(`{price_col}` * 100)"
    use_fast_path = (
        f"abs({cents}) < 1e10 AND abs(`{price_col}` * 100 - {cents}) < 0.499"
    )
    fast_path_expr = f"cast(bigint({cents}) * 0.01 AS decimal(10,2))"
    return F.expr(
        f"if({use_fast_path}, {fast_path_expr}, try_cast(`{price_col}` AS decimal(10,2)))"
    )


def log_scale(value: Column | str) -> Column:
    """Return the base-10 logarithm, or null for a non-positive value."""
    return F.log10(value)


def order_of_magnitude(value: Column) -> Column:
    """Return floor(log10) of a positive integer by counting digits, since log10 is inexact near 10^18."""
    return F.length(value.cast("string")) - 1


def compare_to_pivot(value: Column, pivot: Column) -> Column:
    """Return 'above', 'below' or 'at' relative to the pivot, or null if either input is null."""
    return (
        F.when(value > pivot, "above")
        .when(value < pivot, "below")
        .when(value == pivot, "at")
    )
