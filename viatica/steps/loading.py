"""Load steps: staging a delivery, normalizing it, resolving country names and writing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.model import (
    AGEING,
    AGEING_FILE,
    COST_FILE,
    COST_INDICATORS,
    COUNTRIES,
    FACTS,
    POSITION_COLUMNS,
    SOURCE_TABLES,
    STAR_TABLES,
)
from viatica.operators.columns import union_with_source, summarize
from viatica.operators.constraints import enforce_constraints
from viatica.operators.ordering import assign_serial_keys
from viatica.plans.archive import ARCHIVED_FACTS, append_load, reload_star
from viatica.plans.deliveries import (
    accepted,
    append_ageing_delivery,
    to_indicator_rows,
    resolve_countries,
    validate_delivery,
)
from viatica.plans.seed import validate_countries
from viatica.plans.star import ORPHAN_FACTS, read_star, split_orphans
from viatica.scratch import materialize
from viatica.sources.files import read_stored_delivery
from viatica.sources.store import Store, read_tables
from viatica.tables import Table


def staging_table(
    spark: SparkSession, location: str, view: str = "staged_ageing"
) -> DataFrame:
    """Cast the ageing delivery's valid rows to their declared types and register them as a temporary view."""
    validated_df = validate_delivery(
        read_stored_delivery(Store(spark, location), AGEING_FILE), AGEING_FILE.fields
    )
    staged_df = materialize(
        accepted(validated_df, AGEING_FILE.fields).select(
            "num_linea", *AGEING_FILE.columns
        )
    )
    staged_df.createOrReplaceTempView(view)
    return staged_df


def normalize_split(spark: SparkSession, location: str) -> DataFrame:
    """Split each accepted ageing row into a country row and an indicator row."""
    accepted_df = accepted(
        validate_countries(read_stored_delivery(Store(spark, location), AGEING_FILE)),
        AGEING_FILE.fields,
    )
    dfs_by_table = {
        COUNTRIES: accepted_df.select(*COUNTRIES.columns),
        AGEING: accepted_df.select(*AGEING.columns[1:]),
    }
    return union_with_source(dfs_by_table, "target_table")


def natural_key_resolve(spark: SparkSession, location: str) -> DataFrame:
    """Return the cost delivery's valid rows for known countries, with country names resolved to IDs."""
    return _build_new_cost_indicators(Store(spark, location)).drop("archivo")


def serial_keys(spark: SparkSession, location: str) -> DataFrame:
    """Preview the ``id_registro`` that each cost delivery row would be assigned on append."""
    store = Store(spark, location)
    new_indicators = _build_new_cost_indicators(store).select(
        *POSITION_COLUMNS, "id_pais"
    )
    return assign_serial_keys(
        new_indicators,
        POSITION_COLUMNS,
        store.read(COST_INDICATORS),
        COST_INDICATORS.key,
    ).drop("archivo")


def insert_select(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Copy the ageing indicators and insert the delivery's rows for known countries into the copy."""
    source = Store(spark, location)
    target = source.copy([COUNTRIES, AGEING], output)
    append_ageing_delivery(read_stored_delivery(source, AGEING_FILE), target)
    return target.read(AGEING)


def typed_table_create(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Create and populate the five typed tables, and return each stored column's type and non-null count."""
    source = Store(spark, location)
    tables = (*SOURCE_TABLES, *STAR_TABLES)
    dfs_by_table = {table: source.read(table) for table in tables}
    dfs_by_table[FACTS], orphans = split_orphans(*map(dfs_by_table.get, STAR_TABLES))
    enforce_constraints(dfs_by_table)
    target = (
        Store(spark, output)
        .create(*tables)
        .publish({**dfs_by_table, ORPHAN_FACTS: orphans})
    )

    def profile_table(table: Table) -> DataFrame:
        df = target.read(table)
        column_stats = {
            name: {"data_type": F.lit(data_type), "n_values": F.count(name)}
            for name, data_type in df.dtypes
        }
        return summarize(df, "column_name", column_stats)

    return union_with_source(
        {table: profile_table(table) for table in tables}, "table_name"
    )


def append_sink(
    spark: SparkSession, warehouse: str, archive: str | None = None
) -> DataFrame:
    """Append the star schema to an archive as a new load, matching columns by name, and return all archived facts."""
    target = Store(spark, archive)
    append_load(Store(spark, warehouse), target)
    return target.read(ARCHIVED_FACTS)


def truncate_reload(
    spark: SparkSession, warehouse: str, replica: str | None = None
) -> DataFrame:
    """Atomically reload a replica's fact and dimension tables from the warehouse, and return them joined."""
    target = Store(spark, replica)
    reload_star(*read_tables(spark, warehouse, *STAR_TABLES), target)
    return read_star(target)


def _build_new_cost_indicators(store: Store) -> DataFrame:
    validated_df = validate_delivery(
        read_stored_delivery(store, COST_FILE), COST_FILE.fields
    )
    return to_indicator_rows(
        resolve_countries(validated_df, "pais", store.read(COUNTRIES)), COST_INDICATORS
    )
