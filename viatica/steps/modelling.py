"""Star schema modelling steps: type conversion, deduplication, and surrogate key assignment and lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.model import (
    ALIASES,
    COLLECTIONS,
    DIMENSION,
    FACTS,
    IDENTITY_COLUMNS,
    MEASURE_COLUMNS,
    RECORD_COLUMNS,
    SOURCE_TABLES,
    STAR_TABLES,
)
from viatica.operators.columns import union_with_source
from viatica.operators.ordering import add_row_numbers
from viatica.plans.integrate import Sources, integrate_sources
from viatica.plans.star import (
    get_distinct_identities,
    build_loadable_records,
    join_dimension_by_name,
    read_star,
    to_warehouse_types,
)
from viatica.sources.store import Store


def conform_types(spark: SparkSession, location: str) -> DataFrame:
    """Round integrated records' prices to cents and list the columns that overflow their warehouse types."""
    return to_warehouse_types(integrate_sources(spark, location)).select(
        *RECORD_COLUMNS, "misfits"
    )


def distinct_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct country names and attributes of the integrated records, before any are rejected."""
    return get_distinct_identities(integrate_sources(spark, location))


def row_count(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows in every table that a refresh reads or replaces."""
    store = Store(spark, location)
    tables = (*SOURCE_TABLES, *COLLECTIONS, ALIASES, *STAR_TABLES)
    return union_with_source(
        {
            table: store.read(table).agg(F.count("*").alias("n_rows"))
            for table in tables
        },
        "table_name",
    )


def dimension_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Preview the consecutive ``new_id`` each dimension row would get if keys were reassigned. Nulls sort first."""
    return add_row_numbers(
        Store(spark, warehouse).read(DIMENSION),
        [*IDENTITY_COLUMNS, "id_pais"],
        "new_id",
    )


def fact_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Preview reassigned fact keys as in ``dimension_keys``, ordered by dimension key and measures."""
    numbered_facts = add_row_numbers(
        Store(spark, warehouse).read(FACTS),
        ["id_pais", *MEASURE_COLUMNS, "id_hecho"],
        "new_id",
    )
    return numbered_facts.select("new_id", "id_hecho", "id_pais")


def surrogate_key_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Join the current loadable records to the stored dimension by name, returning one row per matching key."""
    records = build_loadable_records(Sources.read(spark, location))
    return join_dimension_by_name(
        records, Store(spark, location).read(DIMENSION)
    ).select("id_pais", "nombre_pais", *MEASURE_COLUMNS)


def star_join(spark: SparkSession, warehouse: str) -> DataFrame:
    """Join each stored fact to its dimension row."""
    return read_star(Store(spark, warehouse))
