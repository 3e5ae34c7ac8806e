"""Build the star schema from complete records: a country dimension and a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.functions.cells import value_violation
from viatica.functions.numbers import to_cents
from viatica.model import (
    ATTRIBUTE_COLUMNS,
    DIMENSION,
    FACTS,
    IDENTITY_COLUMNS,
    MEASURE_COLUMNS,
    PRICE_COLUMNS,
    RECORD_COLUMNS,
    RECORD_FIELDS,
)
from viatica.operators.constraints import count_by_key, find_orphan_keys
from viatica.operators.joins import attach_summary, salted_join
from viatica.operators.ordering import add_row_numbers
from viatica.plans.integrate import Sources, integrate
from viatica.scratch import materialize
from viatica.sources.store import Store
from viatica.tables import Table, fields

# The columns whose values can exceed the bounds of the warehouse types.
BOUNDED_COLUMNS = (*IDENTITY_COLUMNS, *PRICE_COLUMNS)

TYPED_RECORDS = Table(
    "typed_records",
    (
        *map(DIMENSION.field, IDENTITY_COLUMNS),
        *map(FACTS.field, MEASURE_COLUMNS),
        *fields(misfits="string", unrounded="array<double>", record_id="bigint"),
    ),
)
ORPHAN_FACTS = Table("orphan_facts", FACTS.extended(reason="string").fields)
REJECTED_RECORDS = Table(
    "rejected_records", (*RECORD_FIELDS, *fields(misfits="string"))
)


def to_warehouse_types(records: DataFrame) -> DataFrame:
    """Round prices to cents and add ``misfits``, a comma-separated list of columns that exceed their types.

    Rounding is half away from zero on the decimal representation, so 1.005 gives 1.01. A record with
    violations keeps its ``unrounded`` prices for the quarantine.
    """
    rounded = records.withColumns(
        {
            "unrounded": F.array(*PRICE_COLUMNS),
            **{name: to_cents(name) for name in PRICE_COLUMNS},
        }
    )
    length_violations = [
        F.when(F.isnotnull(value_violation(DIMENSION.field(name))), name)
        for name in IDENTITY_COLUMNS
    ]
    overflow_violations = [F.when(F.isnull(name), name) for name in PRICE_COLUMNS]
    flagged = rounded.withColumn(
        "misfits", F.concat_ws(",", *length_violations, *overflow_violations)
    )
    return flagged.withColumn("unrounded", F.expr("if(misfits = '', NULL, unrounded)"))


def with_record_ids(typed_records: DataFrame) -> DataFrame:
    """Add a unique ``record_id`` to distinguish duplicates. Write the result before use to make the IDs stable."""
    return typed_records.withColumn("record_id", F.monotonically_increasing_id())


def loadable(typed_records: DataFrame) -> DataFrame:
    """Return the records with no type violations."""
    return typed_records.filter("misfits = ''").drop("misfits", "unrounded")


def get_rejected_records(typed_records: DataFrame) -> DataFrame:
    """Return the records with type violations, restoring their unrounded prices."""
    original_prices = {
        name: F.expr(f"unrounded[{index}]") for index, name in enumerate(PRICE_COLUMNS)
    }
    return (
        typed_records.filter("misfits != ''")
        .withColumns(original_prices)
        .select(*REJECTED_RECORDS.columns)
    )


def build_loadable_records(sources: Sources) -> DataFrame:
    """Return the loadable records with IDs, materialized for callers that read them twice."""
    return loadable(
        materialize(with_record_ids(to_warehouse_types(integrate(sources))))
    )


def get_distinct_identities(records: DataFrame) -> DataFrame:
    """Return the distinct natural keys (name and attributes). A name with conflicting documents has several."""
    return records.select(*IDENTITY_COLUMNS).distinct()


def derive_dimension(records: DataFrame) -> DataFrame:
    """Assign surrogate keys 1..N to the distinct natural keys, in code point order."""
    return add_row_numbers(
        get_distinct_identities(records), IDENTITY_COLUMNS, "id_pais"
    )


def join_dimension_by_name(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join each record's measures to every dimension row with the same country name.

    Name is the only join key, so n records of a name with d sets of attributes fan out to n * d rows.
    """
    return salted_join(
        records.drop(*ATTRIBUTE_COLUMNS), dimension, "nombre_pais", "record_id"
    )


def facts_of(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the facts, numbered 1..M by dimension key and then by measures.

    ``record_id`` does not affect the result. It spreads the sort of many identical facts across tasks.
    """
    order_columns = ["id_pais", *MEASURE_COLUMNS, "record_id"]
    return add_row_numbers(
        join_dimension_by_name(records, dimension).select(*order_columns),
        order_columns,
        "id_hecho",
    ).drop("record_id")


def join_star(dimension: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join the facts to the dimension to add the country name and attributes."""
    return salted_join(facts, dimension, "id_pais", "id_hecho", how).select(
        "id_hecho", "id_pais", *RECORD_COLUMNS
    )


def split_orphans(
    dimension: DataFrame, facts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the facts into those that satisfy the foreign key and orphans, which carry a ``reason``."""
    orphan_keys = find_orphan_keys(
        count_by_key(facts, "id_pais"), "id_pais", dimension, "id_pais"
    )
    flagged = attach_summary(
        facts,
        orphan_keys.selectExpr("id_pais", "'id_pais: no parent' AS reason"),
        ["id_pais"],
        "left",
    )
    return flagged.filter("reason IS NULL"), flagged.filter("reason IS NOT NULL")


def read_star(store: Store) -> DataFrame:
    """Read and join the dimension and facts from one version of a stored warehouse."""
    return join_star(store.read(DIMENSION), store.read(FACTS))


def build_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Build the country dimension that a refresh would write."""
    return derive_dimension(
        loadable(to_warehouse_types(integrate(Sources.read(spark, location))))
    )


def build_fact(spark: SparkSession, location: str) -> DataFrame:
    """Build the fact table that a refresh would write."""
    records = build_loadable_records(Sources.read(spark, location))
    return facts_of(records, derive_dimension(records))
