"""Validate CSV deliveries and merge subsequent ones into the source tables.

A delivery is a DataFrame of string columns plus each row's source position, as read by ``sources.files``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.functions.cells import rejection_reason
from viatica.model import (
    AGEING,
    AGEING_FILE,
    ATTRIBUTE_COLUMNS,
    COST_FILE,
    COST_INDICATORS,
    COUNTRIES,
    IDENTITY_COLUMNS,
    POSITION_COLUMNS,
    POSITION_FIELDS,
)
from viatica.operators.columns import union_all
from viatica.operators.joins import skew_join
from viatica.operators.ordering import assign_serial_keys
from viatica.operators.selection import get_latest_rows
from viatica.scratch import materialize, releasing_intermediates
from viatica.sources.files import read_stored_delivery
from viatica.sources.store import Store
from viatica.tables import Field, Table, fields_of_type

UNKNOWN_COUNTRY = "unknown country"


def quarantine_table(file_schema: Table) -> Table:
    """Define the quarantine table for a file's rejected rows, holding their raw values and the ``reason``."""
    string_fields = fields_of_type("string", *file_schema.columns, "texto", "reason")
    return Table(f"{file_schema.name}_rejected", (*POSITION_FIELDS, *string_fields))


# Rows rejected by the latest country upsert. Seeding and appends are quarantined separately.
UNMERGED_COUNTRIES = Table("unmerged_countries", quarantine_table(AGEING_FILE).fields)


def validate_delivery(
    delivery_df: DataFrame, fields_to_check: Iterable[Field]
) -> DataFrame:
    """Add a rejection ``reason`` (null for valid rows) and keep the raw text only for invalid rows."""
    validated_df = delivery_df.withColumn(
        "reason", F.coalesce("flaw", rejection_reason(fields_to_check))
    ).drop("flaw")
    return validated_df.withColumn("texto", F.expr("if(reason IS NULL, NULL, texto)"))


def accepted(validated_df: DataFrame, fields_to_cast: Iterable[Field]) -> DataFrame:
    """Return rows with no rejection ``reason``, casting the given fields to their declared types."""
    return validated_df.filter("reason IS NULL").withColumns(
        {
            field.name: F.expr(f"try_cast({field.name} AS {field.type})")
            for field in fields_to_cast
        }
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return rows with a rejection ``reason``, leaving their values as strings."""
    return validated_df.filter("reason IS NOT NULL")


def resolve_countries(
    validated_df: DataFrame, country_col: str, countries_df: DataFrame
) -> DataFrame:
    """Look up ``country_id`` by exact name match, and set a rejection reason for unmatched rows."""
    lookup_df = countries_df.select(
        F.col("nombre_pais").alias(country_col), F.col("id_pais").alias("country_id")
    )
    unmatched_reason = F.when(F.isnull("country_id"), UNKNOWN_COUNTRY)
    return skew_join(validated_df, lookup_df, [country_col], "left").withColumn(
        "reason", F.coalesce("reason", unmatched_reason)
    )


def to_indicator_rows(resolved_df: DataFrame, table: Table) -> DataFrame:
    """Project accepted rows onto an indicator table's schema, with their source position in place of its key."""
    measure_fields = [
        field for field in table.fields if field.name not in (table.key, "id_pais")
    ]
    measure_cols = [field.name for field in measure_fields]
    return accepted(resolved_df, measure_fields).selectExpr(
        *POSITION_COLUMNS, "country_id AS id_pais", *measure_cols
    )


def append_cost_delivery(
    delivery_df: DataFrame, store: Store, delivery_id: str | None = None
) -> None:
    """Append a cost delivery to the cost indicators, assigning the next serial keys in line order.

    Rows that fail validation or reference an unknown country are quarantined. A ``delivery_id`` that the
    store has already processed is skipped, which makes retries idempotent.
    """
    _append_indicators(
        validate_delivery(delivery_df, COST_FILE.fields),
        COST_FILE,
        "pais",
        COST_INDICATORS,
        store,
        delivery_id,
    )


def append_ageing_delivery(
    delivery_df: DataFrame, store: Store, delivery_id: str | None = None
) -> None:
    """Append ageing indicators as in ``append_cost_delivery``, matching countries by name, not by the delivered id."""
    fields_to_check = [
        AGEING_FILE.field(name)
        for name in ("nombre_pais", "poblacion", "tasa_de_envejecimiento")
    ]
    _append_indicators(
        validate_delivery(delivery_df, fields_to_check),
        AGEING_FILE,
        "nombre_pais",
        AGEING,
        store,
        delivery_id,
    )


def _append_indicators(
    validated_df: DataFrame,
    file_schema: Table,
    country_col: str,
    table: Table,
    store: Store,
    delivery_id: str | None,
) -> None:
    if _delivery_marker_key(table, delivery_id) in store.marks:
        return
    with releasing_intermediates(store.spark):
        resolved_df = materialize(
            resolve_countries(validated_df, country_col, store.read(COUNTRIES))
        )
        new_df = assign_serial_keys(
            to_indicator_rows(resolved_df, table),
            POSITION_COLUMNS,
            store.read(table),
            table.key,
        )
        store.publish(
            append={
                table: new_df,
                quarantine_table(file_schema): rejected(resolved_df),
            },
            marks=(
                {_delivery_marker_key(table, delivery_id): store.version + 1}
                if delivery_id
                else None
            ),
        )


def _delivery_marker_key(table: Table, delivery_id: str | None) -> str:
    return f"{table.name} took delivery {delivery_id} in version"


def merge_ageing_delivery(
    delivery_df: DataFrame, store: Store, delivery_id: str | None = None
) -> None:
    """Upsert an ageing delivery's countries, then append its indicators. Safe to retry after an interruption."""
    if _delivery_marker_key(AGEING, delivery_id) not in store.marks:
        merge_country_delivery(delivery_df, store)
        append_ageing_delivery(delivery_df, store, delivery_id)


def merge_country_delivery(delivery_df: DataFrame, store: Store) -> DataFrame:
    """Upsert an ageing delivery into the countries table and return each country with the ``action`` taken.

    Rows are deduplicated by name, keeping the last line. Existing countries keep their id and are updated
    with the non-null incoming attributes; new countries get the next ids in name order. Nothing is
    deleted, and the upsert is idempotent.
    """
    validated_df = validate_delivery(
        delivery_df, [AGEING_FILE.field(name) for name in IDENTITY_COLUMNS]
    )
    latest_df = get_latest_rows(
        validated_df.filter("reason IS NULL").select(
            *POSITION_COLUMNS, *IDENTITY_COLUMNS
        ),
        ["nombre_pais"],
        POSITION_COLUMNS,
    )
    latest_df = materialize(latest_df.select(*IDENTITY_COLUMNS))
    existing_df = store.read(COUNTRIES)

    incoming_df = latest_df.select(
        "nombre_pais", F.struct(*ATTRIBUTE_COLUMNS).alias("offered")
    )
    merged_attributes = {
        name: F.coalesce(f"offered.{name}", name) for name in ATTRIBUTE_COLUMNS
    }
    updated_df = existing_df.join(incoming_df, "nombre_pais", "left").withColumns(
        merged_attributes
    )
    inserted_df = assign_serial_keys(
        latest_df.join(existing_df, "nombre_pais", "left_anti"),
        ["nombre_pais"],
        existing_df,
        "id_pais",
    )
    store.publish(
        {
            COUNTRIES: union_all([updated_df, inserted_df]),
            UNMERGED_COUNTRIES: rejected(validated_df),
        }
    )

    previous_df = existing_df.select(
        "id_pais", F.struct(*ATTRIBUTE_COLUMNS).alias("was")
    )
    action = (
        F.when(F.isnull("was"), "inserted")
        .when(F.struct(*ATTRIBUTE_COLUMNS) == F.col("was"), "unchanged")
        .otherwise("updated")
    )
    return (
        store.read(COUNTRIES)
        .join(previous_df, "id_pais", "left")
        .select(*COUNTRIES.columns, action.alias("action"))
    )


def append_cost_indicators(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Append the pending cost delivery to a copy of the cost indicators, flagging its rows with ``is_new``."""
    source = Store(spark, location)
    target = source.copy([COUNTRIES, COST_INDICATORS], output)
    append_cost_delivery(read_stored_delivery(source, COST_FILE), target)
    max_existing_key = source.read(COST_INDICATORS).agg(F.max("id_registro")).scalar()
    is_new = F.coalesce(F.col("id_registro") > max_existing_key, F.lit(True))
    return target.read(COST_INDICATORS).withColumn("is_new", is_new)


def upsert_countries(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert the pending ageing delivery into a copy of the countries table."""
    source = Store(spark, location)
    return merge_country_delivery(
        read_stored_delivery(source, AGEING_FILE), source.copy([COUNTRIES], output)
    )
