"""Validate values against their field definitions.

Spark's built-in casts are too lenient for ingestion: they trim spaces, accept exponents and never
check length. Numbers are rounded half away from zero to the declared scale before the overflow check.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from viatica.tables import Field

# The only numeric formats accepted in input files.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _bounds_violation(field: Field) -> str:
    name = f"`{field.name}`"
    if field.type != "string":
        return f"if({name} IS NOT NULL AND try_cast({name} AS {field.type}) IS NULL, 'overflow', NULL)"
    if field.max_length is not None:
        return f"if(length({name}) > {field.max_length}, 'too_long', NULL)"
    return "string(NULL)"


def value_violation(field: Field) -> Column:
    """Return 'too_long' or 'overflow' if the field's typed column exceeds its bounds, otherwise null."""
    return F.expr(_bounds_violation(field))


def cell_violation(field: Field) -> Column:
    """Validate a raw string column like ``value_violation``, also returning 'not_a_number' for malformed numbers."""
    if field.type == "string":
        return value_violation(field)
    pattern = INTEGER_PATTERN if field.type == "bigint" else DECIMAL_PATTERN
    return F.expr(
        f"if(`{field.name}` NOT RLIKE r'{pattern}', 'not_a_number', {_bounds_violation(field)})"
    )


def rejection_reason(fields: Iterable[Field]) -> Column:
    """Return the first validation error in a row of raw strings, such as 'poblacion: overflow', or null."""
    reasons = []
    for field in fields:
        if field.required:
            reasons.append(F.when(F.isnull(field.name), f"{field.name}: null"))
        reasons.append(F.concat(F.lit(f"{field.name}: "), cell_violation(field)))
    return F.coalesce(*reasons)
