"""Missing-value helpers. Null and NaN count as missing; empty strings and zero do not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark otherwise treats NaN as non-null in coalesce and sorts it above every number."""
    return F.nanvl(value, F.lit(None))


def all_not_null(*columns: str) -> Column:
    """Return true when no column is null, as a conjunction that Spark can push down into joins and scans."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def null_column_names(*columns: str) -> Column:
    """Return the comma-separated names of the null columns, or an empty string if there are none."""
    return F.concat_ws(",", *(F.when(F.isnull(name), name) for name in columns))
