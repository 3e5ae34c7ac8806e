"""Maintenance between refreshes: dimension merges with stable keys, and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.model import (
    COST_DOCUMENTS,
    DIMENSION,
    FACTS,
    IDENTITY_COLUMNS,
    MEASURE_COLUMNS,
    STAR_TABLES,
)
from viatica.operators.constraints import enforce_constraints
from viatica.operators.joins import salted_join, skew_join
from viatica.operators.ordering import assign_serial_keys
from viatica.plans.integrate import Sources, integrate
from viatica.plans.star import get_distinct_identities, loadable, to_warehouse_types
from viatica.scratch import materialize
from viatica.sources.store import Store, read_folders

# Deduplicated files also store the number of input rows merged into each row. Other readers ignore that column.
_MERGED_FACTS = FACTS.extended(n_merged="bigint")
_COUNTED_DOCUMENTS = COST_DOCUMENTS.extended(n_copies="bigint")


def merge_dimension(records: DataFrame, store: Store) -> DataFrame:
    """Insert the records' new natural keys into a stored dimension, leaving existing rows and keys unchanged.

    Returns the whole dimension with each row's ``status``: 'new', 'kept', or 'retired' if it is
    no longer in the records. Retired rows are retained because older facts may reference them.
    """
    incoming = materialize(get_distinct_identities(records))
    existing = store.read(DIMENSION)
    new_rows = incoming.join(existing, list(IDENTITY_COLUMNS), "left_anti")
    store.publish(
        append={
            DIMENSION: assign_serial_keys(
                new_rows, IDENTITY_COLUMNS, existing, "id_pais"
            )
        }
    )

    is_existing = F.col("id_pais") <= existing.agg(F.max("id_pais")).scalar()
    status = (
        F.when(is_existing & F.col("is_incoming"), "kept")
        .when(is_existing, "retired")
        .otherwise("new")
    )
    merged = skew_join(
        store.read(DIMENSION),
        incoming.withColumn("is_incoming", F.lit(True)),
        IDENTITY_COLUMNS,
        "left",
    )
    return merged.select(*DIMENSION.columns, status.alias("status"))


def collapse_variants(store: Store) -> DataFrame:
    """Undo the fan-out from joins on name, keeping one dimension row per name and one copy of each fact.

    The lowest ID is kept, both per name and among facts that become duplicates after key remapping.
    Orphan facts are dropped. Returns the facts with their country name and ``n_merged``.
    """
    dimension = store.read(DIMENSION)
    min_ids = dimension.groupBy("nombre_pais").agg(F.min("id_pais").alias("survivor"))
    key_mapping = skew_join(dimension, min_ids, ["nombre_pais"], "left")
    key_mapping = materialize(
        key_mapping.withColumn("survivor", F.coalesce("survivor", "id_pais"))
    )
    merged_facts = (
        salted_join(store.read(FACTS), key_mapping, "id_pais", "id_hecho")
        .groupBy(F.col("survivor").alias("id_pais"), *MEASURE_COLUMNS)
        .agg(F.min("id_hecho").alias("id_hecho"), F.count("*").alias("n_merged"))
    )
    staged = store.stage_all(
        {
            DIMENSION: key_mapping.filter("id_pais = survivor"),
            _MERGED_FACTS: merged_facts,
        }
    )
    deduped_dimension, facts = (
        read_folders(store.spark, table, folders) for table, folders in staged.items()
    )
    enforce_constraints({DIMENSION: deduped_dimension, FACTS: facts})
    store.commit({DIMENSION: staged[DIMENSION], FACTS: staged[_MERGED_FACTS]})
    joined = salted_join(facts, deduped_dimension, "id_pais", "id_hecho")
    return joined.select(
        "id_hecho", "id_pais", "nombre_pais", *MEASURE_COLUMNS, "n_merged"
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate on all columns but ID and insertion time, keeping the earliest and adding ``n_copies``."""
    order_columns = ("insertado_en", "doc_id")
    content_columns = [
        column for column in documents.columns if column not in order_columns
    ]
    groups = documents.groupBy(*content_columns).agg(
        F.min(F.struct(*order_columns)).alias("first"), F.count("*").alias("n_copies")
    )
    return groups.select(*content_columns, "first.*", "n_copies")


def dimension_upsert_stable_keys(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Merge the current sources into a copy of the dimension, preserving all existing surrogate keys."""
    records = loadable(to_warehouse_types(integrate(Sources.read(spark, location))))
    return merge_dimension(records, Store(spark, location).copy([DIMENSION], output))


def collapse_dimension_variants(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the warehouse (see ``collapse_variants``)."""
    return collapse_variants(Store(spark, warehouse).copy(STAR_TABLES, output))


def dedupe_cost_documents(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the cost collection without duplicate imports, which would produce duplicate facts."""
    target = Store(spark, output)
    folder = target.stage(
        _COUNTED_DOCUMENTS,
        deduplicate_documents(Store(spark, location).read(COST_DOCUMENTS)),
    )
    target.commit({COST_DOCUMENTS: [folder]})
    deduped_documents = read_folders(spark, _COUNTED_DOCUMENTS, [folder])
    return deduped_documents.select(
        "doc_id", "pais", "observado_en", "insertado_en", "n_copies"
    )
