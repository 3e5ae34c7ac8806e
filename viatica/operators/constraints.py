"""Relational constraints as jobs. Files enforce none, so loads check them before they publish."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.functions.cells import cell_violation, value_violation
from viatica.operators.columns import summarize, union_all
from viatica.tables import Field, Table


class ConstraintError(ValueError):
    """Rows break their table's declaration. ``violations`` counts them for each constraint."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(
            "; ".join(
                f"{name} ({count} rows)" for name, count in sorted(violations.items())
            )
        )
        self.violations = dict(violations)


def count_by_key(rows: DataFrame, column: str, name: str = "n_rows") -> DataFrame:
    """Each non-null value of a column with its number of rows."""
    return (
        rows.filter(F.isnotnull(column)).groupBy(column).agg(F.count("*").alias(name))
    )


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """The non-null values that occur on several rows, with their ``occurrences``."""
    return count_by_key(rows, column, "occurrences").filter("occurrences > 1")


def find_orphan_keys(
    keys: DataFrame, column: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """The rows of ``key_counts`` whose value is no key of the parent table."""
    return keys.join(
        parents.select(F.col(parent_key).alias(column)), column, "left_anti"
    )


def count_violations(rows: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """``check_name``, ``rows_checked`` and ``violations`` for each named condition, in one pass."""
    total = F.count("*")
    counts = {
        name: {"rows_checked": total, "violations": F.count_if(broken)}
        for name, broken in checks.items()
    }
    return summarize(rows, "check_name", counts)


def count_missing_values(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """``n_rows``, ``n_null`` and ``n_empty`` for each text column, in one pass."""
    counts = {
        name: {
            "n_rows": F.expr("count(*)"),
            "n_null": F.expr(f"count_if(`{name}` IS NULL)"),
            "n_empty": F.expr(f"count_if(`{name}` = '')"),
        }
        for name in columns
    }
    return summarize(rows, "column_name", counts)


def find_invalid_cells(
    rows: DataFrame, declared: Iterable[Field], row_id: Sequence[str]
) -> DataFrame:
    """``column_name``, ``cell_text`` and ``violation`` of each text cell that does not fit its field."""
    cells = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(field.name).alias("cell_text"),
            cell_violation(field).alias("violation"),
        )
        for field in declared
    ]
    return rows.select(*row_id, F.inline(F.array(*cells))).filter(
        "violation IS NOT NULL"
    )


def enforce_constraints(
    contents: Mapping[Table, DataFrame], within: str | None = None
) -> None:
    """Raise ConstraintError unless all tables keep their keys, required columns, lengths and precision.

    Foreign keys are checked against those parents that are among ``contents``. With ``within``, keys
    hold separately for each value of that numeric column. All checks run as one query, which returns
    one row per broken constraint.
    """
    findings = [
        count_violations(rows, _build_row_checks(table))
        for table, rows in contents.items()
    ]
    if keys := [
        use
        for table in contents
        for use in _select_constraint_keys(table, contents, within)
    ]:
        findings.append(_count_key_violations(union_all(keys)))
    if (
        broken := union_all(findings)
        .filter("violations > 0")
        .select("check_name", "violations")
        .collect()
    ):
        raise ConstraintError(dict(broken))


def _build_row_checks(table: Table) -> dict[str, Column]:
    checks = {}
    for field in table.fields:
        checks[f"{table.name}.{field.name} is out of bounds"] = F.isnotnull(
            value_violation(field)
        )
        if field.required or field.name == table.key:
            checks[f"{table.name}.{field.name} is null"] = F.isnull(field.name)
    return checks


def _select_constraint_keys(
    table: Table, contents: Mapping[Table, DataFrame], within: str | None
) -> Iterator[DataFrame]:
    """For each key constraint, the values that must be 'unique', or must each be a 'child' of some 'parent'."""

    def uses(rows: DataFrame, column: str, check: str, role: str) -> DataFrame:
        keyed = rows.filter(F.isnotnull(column))
        key = f"concat_ws(' ', {within}, {column})" if within else f"string({column})"
        return keyed.selectExpr(
            f"'{table.name}.{check}' AS check_name",
            f"{key} AS key",
            f"'{role}' AS role",
        )

    for field in table.fields:
        if field.unique or field.name == table.key:
            yield uses(contents[table], field.name, f"{field.name} repeats", "unique")
        if field.parent in contents:
            yield uses(
                contents[table], field.name, f"{field.name} has no parent", "child"
            )
            yield uses(
                contents[field.parent],
                field.parent.key,
                f"{field.name} has no parent",
                "parent",
            )


def _count_key_violations(uses: DataFrame) -> DataFrame:
    """One shuffle serves all key constraints, and each task reduces a hot key to one row before it."""
    return (
        uses.groupBy("check_name", "key")
        .agg(
            *(
                F.expr(f"count_if(role = '{role}') AS n_{role}")
                for role in ("unique", "child", "parent")
            )
        )
        .filter("n_unique > 1 OR (n_child > 0 AND n_parent = 0)")
        .groupBy("check_name")
        .agg(F.expr("sum(n_unique + n_child) AS violations"))
    )
