"""Data quality checks for a loaded star schema, which may have been modified since it was validated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.functions.missing import all_not_null
from viatica.model import IDENTITY_COLUMNS, MEASURE_COLUMNS, STAR_TABLES
from viatica.operators.columns import summarize, union_all
from viatica.sources.store import read_tables


def warehouse_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return one row of control totals: dimension, fact and joined row counts, plus a price checksum."""
    dimension, facts = read_tables(spark, warehouse, *STAR_TABLES)
    return _count_rows_per_key(dimension, facts).selectExpr(
        "coalesce(sum(n_dimension), 0) AS dimension_rows",
        "coalesce(sum(n_facts), 0) AS fact_rows",
        "coalesce(sum(n_facts) FILTER (WHERE n_dimension > 0), 0) AS joined_rows",
        "cast(coalesce(sum(prices) FILTER (WHERE n_dimension > 0), 0) AS decimal(28,2)) AS big_mac_total",
    )


def warehouse_integrity_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count rows checked and violations for seven referential integrity, completeness and uniqueness checks.

    A row may fail more than one check.
    """
    dimension, facts = read_tables(spark, warehouse, *STAR_TABLES)
    row_count = F.count("*").alias("n")
    fact_counts = (
        facts.groupBy("id_pais", *MEASURE_COLUMNS)
        .agg(row_count)
        .withColumn("is_complete", all_not_null(*MEASURE_COLUMNS))
    )
    name_counts = dimension.groupBy("nombre_pais").agg(
        row_count, F.count_if(~all_not_null(*IDENTITY_COLUMNS)).alias("n_incomplete")
    )
    key_counts = _count_rows_per_key(dimension, facts)
    referential_checks = {
        "null_key": _build_check_aggregates(
            "n_facts", "if(id_pais IS NULL, n_facts, 0)"
        ),
        "orphan_fact": _build_check_aggregates(
            "n_facts", "if(id_pais IS NOT NULL AND n_dimension = 0, n_facts, 0)"
        ),
        "unused_dimension": _build_check_aggregates(
            "n_dimension", "if(n_facts = 0, n_dimension, 0)"
        ),
    }
    fact_checks = {
        "incomplete_fact": _build_check_aggregates("n", "if(is_complete, 0, n)"),
        "repeated_fact": _build_check_aggregates("n", "n - 1"),
    }
    dimension_checks = {
        "incomplete_dimension": _build_check_aggregates("n", "n_incomplete"),
        "ambiguous_name": _build_check_aggregates(
            "n", "if(nombre_pais IS NOT NULL AND n > 1, n, 0)"
        ),
    }
    audits = (
        (key_counts, referential_checks),
        (fact_counts, fact_checks),
        (name_counts, dimension_checks),
    )
    return union_all(
        summarize(counts, "check_name", checks) for counts, checks in audits
    )


def _count_rows_per_key(dimension: DataFrame, facts: DataFrame) -> DataFrame:
    """Count both tables' rows and sum prices per ``id_pais``, avoiding a join that would shuffle the facts."""
    return (
        union_all([facts, dimension.selectExpr("id_pais", "true AS is_listed")])
        .groupBy("id_pais")
        .agg(
            F.count("is_listed").alias("n_dimension"),
            F.count("id_hecho").alias("n_facts"),
            F.sum("precio_big_mac").alias("prices"),
        )
    )


def _build_check_aggregates(
    checked_expr: str, violations_expr: str
) -> Mapping[str, Column]:
    """Build a check's aggregates from SQL expressions for each group's checked and failing row counts."""
    return {
        "rows_checked": F.expr(f"coalesce(sum({checked_expr}), 0)"),
        "violations": F.expr(f"coalesce(sum({violations_expr}), 0)"),
    }
