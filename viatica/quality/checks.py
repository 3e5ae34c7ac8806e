"""Constraint checks on incoming data. Each returns the violations, so that they can be fixed at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.functions.cells import cell_violation
from viatica.model import (
    AGEING_FILE,
    ALIASES,
    BIG_MAC_DOCUMENTS,
    COLLECTIONS,
    COST_DOCUMENTS,
    COST_FILE,
    COUNTRIES,
    DIMENSION,
)
from viatica.operators.columns import union_with_source, union_all
from viatica.operators.constraints import (
    count_by_key,
    find_invalid_cells,
    count_missing_values,
    find_duplicate_values,
    find_orphan_keys,
)
from viatica.operators.joins import skew_join, translate
from viatica.sources.files import read_stored_delivery
from viatica.sources.store import Store
from viatica.tables import Table

_LAYOUTS = (AGEING_FILE, COST_FILE)


def check_primary_key(spark: SparkSession, location: str) -> DataFrame:
    """Return the ageing input lines whose ID is null, not an integer, or a duplicate after casting."""
    lines = read_stored_delivery(Store(spark, location), AGEING_FILE)
    is_invalid = F.isnotnull(cell_violation(AGEING_FILE.field("id_pais")))
    ids = lines.select(
        "num_linea",
        F.when(F.isnull("id_pais"), "null")
        .when(is_invalid, "not_integer")
        .alias("violation"),
        F.when(~is_invalid, F.expr("try_cast(id_pais AS bigint)")).alias("id_pais"),
    )
    return (
        skew_join(ids, find_duplicate_values(ids, "id_pais"), ["id_pais"], "left")
        .filter("violation IS NOT NULL OR occurrences IS NOT NULL")
        .selectExpr(
            "num_linea",
            "coalesce(violation, 'duplicate') AS violation",
            "id_pais",
            "occurrences",
        )
    )


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    """Return the duplicate country names in each table joined on name, where they cause fan-out."""
    store = Store(spark, location)
    names = {
        AGEING_FILE: read_stored_delivery(store, AGEING_FILE).select("nombre_pais"),
        COST_FILE: read_stored_delivery(store, COST_FILE).select("pais"),
        COST_DOCUMENTS: store.read(COST_DOCUMENTS).select("pais"),
        BIG_MAC_DOCUMENTS: store.read(BIG_MAC_DOCUMENTS).select("pais"),
        DIMENSION: store.read(DIMENSION).select("nombre_pais"),
    }
    duplicates = {
        table: find_duplicate_values(df.toDF("pais"), "pais")
        for table, df in names.items()
    }
    return union_with_source(duplicates, "source_table")


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    """Count null and empty values in every input column. Only a null in a required column fails the check."""
    store = Store(spark, location)

    def check_table(table: Table) -> DataFrame:
        is_required = F.col("column_name").isin(
            [field.name for field in table.fields if field.required]
        )
        return count_missing_values(
            read_stored_delivery(store, table), table.columns
        ).withColumn("required", is_required)

    counts = union_with_source(
        {table: check_table(table) for table in _LAYOUTS}, "source_table"
    )
    return counts.withColumn("passed", F.expr("NOT required OR n_null = 0"))


def check_type_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Return every input value that is too long, not a valid number, or too large for its declared precision."""
    store = Store(spark, location)

    def check_table(table: Table) -> DataFrame:
        return find_invalid_cells(
            read_stored_delivery(store, table), table.fields, ["num_linea"]
        )

    return union_with_source(
        {table: check_table(table) for table in _LAYOUTS}, "source_table"
    )


def check_foreign_key(spark: SparkSession, location: str) -> DataFrame:
    """Return the unmatched country names in the cost input and, after alias resolution, in both collections."""
    store = Store(spark, location)
    file_counts = union_with_source(
        {COST_FILE: count_by_key(read_stored_delivery(store, COST_FILE), "pais")},
        "child_table",
    )
    raw_name_counts = union_with_source(
        {table: count_by_key(store.read(table), "pais") for table in COLLECTIONS},
        "child_table",
    )
    document_counts = (
        translate(raw_name_counts, "pais", store.read(ALIASES))
        .groupBy("child_table", "pais")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    orphans = find_orphan_keys(
        union_all([file_counts, document_counts]),
        "pais",
        store.read(COUNTRIES),
        "nombre_pais",
    )
    return orphans.select("child_table", "pais", "n_rows")
