"""Integration steps: preparing each source, merging the sources and coalescing to one value per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viatica.functions import numbers
from viatica.functions.missing import all_not_null
from viatica.model import (
    AGEING,
    ALIASES,
    ATTRIBUTE_COLUMNS,
    BIG_MAC_DOCUMENTS,
    CATEGORIES,
    COLLECTIONS,
    COST_DOCUMENTS,
    COST_INDICATORS,
    RECORD_COLUMNS,
    SOURCE_TABLES,
)
from viatica.operators.columns import union_all, add_missing_columns
from viatica.operators.joins import translate
from viatica.plans.integrate import (
    COST_INDICATOR_RENAMES,
    Sources,
    build_candidate_records,
    join_indicators,
)
from viatica.sources.documents import with_big_mac_price, with_prices
from viatica.sources.store import Store, read_tables


def project_columns(spark: SparkSession, location: str) -> DataFrame:
    """Select the raw country name and price, the only Big Mac fields used in integration."""
    return (
        Store(spark, location)
        .read(BIG_MAC_DOCUMENTS)
        .selectExpr("pais AS nombre_pais", "precio_big_mac_usd")
    )


def rename_columns(spark: SparkSession, location: str) -> DataFrame:
    """Rename cost indicator columns to avoid name collisions when joining to the ageing indicators."""
    return (
        Store(spark, location)
        .read(COST_INDICATORS)
        .withColumnsRenamed(COST_INDICATOR_RENAMES)
    )


def drop_columns(spark: SparkSession, location: str) -> DataFrame:
    """Read cost documents, pruning from the scan the nested costs that make up most of their size."""
    return Store(spark, location).read(COST_DOCUMENTS).drop("costos_diarios")


def optional_column(spark: SparkSession, location: str) -> DataFrame:
    """Select country attributes from both document collections, filling missing fields with null."""
    store = Store(spark, location)
    columns = ("doc_id", "pais", "poblacion", *ATTRIBUTE_COLUMNS)
    return union_all(
        add_missing_columns(
            store.read(table), map(COST_DOCUMENTS.field, columns)
        ).select(*columns)
        for table in COLLECTIONS
    )


def translate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's country name before and after a single alias lookup."""
    *collections, aliases = read_tables(spark, location, *COLLECTIONS, ALIASES)
    documents = union_all(collections).selectExpr("doc_id", "pais AS spelling", "pais")
    return translate(documents, "pais", aliases, "doc_id")


def flatten_nested(spark: SparkSession, location: str) -> DataFrame:
    """Extract the four prices from each cost document's nested object."""
    return with_prices(Store(spark, location).read(COST_DOCUMENTS)).select(
        "doc_id", *CATEGORIES
    )


def nan_to_null(spark: SparkSession, location: str) -> DataFrame:
    """Return Big Mac prices with NaN replaced by null."""
    return with_big_mac_price(Store(spark, location).read(BIG_MAC_DOCUMENTS)).select(
        "doc_id", "precio_big_mac"
    )


def row_mean(spark: SparkSession, location: str) -> DataFrame:
    """Return each pair of populations from the relational sources with its unrounded mean."""
    population_columns = ("poblacion_env", "poblacion_costos")
    mean = (
        numbers.row_mean(*population_columns)
        .cast("decimal(27,7)")
        .alias("mean_population")
    )
    return join_indicators(*read_tables(spark, location, *SOURCE_TABLES)).select(
        "id_pais", *population_columns, mean
    )


def round_half_even(spark: SparkSession, location: str) -> DataFrame:
    """Return each ageing indicator's population before and after half-even rounding to an integer."""
    rounded = numbers.round_half_even("poblacion").alias("whole_population")
    return (
        Store(spark, location).read(AGEING).select("id_registro", "poblacion", rounded)
    )


def outer_attach_measure(spark: SparkSession, location: str) -> DataFrame:
    """Return the merged rows with one measure unique to each source, showing which sources matched."""
    measure_columns = (
        "tasa_envejecimiento",
        "costo_hospedaje_promedio",
        "precio_big_mac",
    )
    return build_candidate_records(Sources.read(spark, location)).select(
        "nombre_pais", *measure_columns
    )


def coalesce_by_priority(spark: SparkSession, location: str) -> DataFrame:
    """Return all merged rows after coalescing by source priority, including incomplete rows."""
    return build_candidate_records(Sources.read(spark, location))


def completeness_filter(spark: SparkSession, location: str) -> DataFrame:
    """Return the merged rows with no nulls. A refresh produces the same rows without the outer joins."""
    return build_candidate_records(Sources.read(spark, location)).filter(
        all_not_null(*RECORD_COLUMNS)
    )
