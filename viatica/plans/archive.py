"""Archive numbered loads of the star schema and roll the warehouse back to one of them.

File storage does not enforce key constraints, so every append and reload first validates the keys of
the resulting tables, and quarantines orphan facts that have no dimension row in the same load.
"""

from __future__ import annotations

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.model import DIMENSION, FACTS, MEASURE_COLUMNS, RECORD_COLUMNS, STAR_TABLES
from viatica.operators.columns import conform_to_schema, union_all
from viatica.operators.constraints import ConstraintError, enforce_constraints
from viatica.operators.joins import skew_join
from viatica.plans.integrate import Sources
from viatica.plans.refresh import RefreshRefused, refresh
from viatica.plans.star import ORPHAN_FACTS, join_star, split_orphans
from viatica.scratch import releasing_intermediates
from viatica.sources.store import Store, read_folders
from viatica.tables import Field, Table

log = logging.getLogger(__name__)

_LOAD_NUMBER_FIELD = Field("load_number", "int", required=True)
# Key constraints on the archive tables apply within each load.
ARCHIVED_DIMENSION = Table(
    f"{DIMENSION.name}_archive", (_LOAD_NUMBER_FIELD, *DIMENSION.fields), DIMENSION.key
)
ARCHIVED_FACTS = Table(
    f"{FACTS.name}_archive",
    (
        _LOAD_NUMBER_FIELD,
        FACTS.field(FACTS.key),
        Field("id_pais", "bigint", parent=ARCHIVED_DIMENSION),
        *map(FACTS.field, MEASURE_COLUMNS),
    ),
    FACTS.key,
)
UNARCHIVED_FACTS = Table("unarchived_facts", (_LOAD_NUMBER_FIELD, *ORPHAN_FACTS.fields))


def append_load(
    warehouse_store: Store, archive_store: Store, load_number: int | None = None
) -> None:
    """Append the warehouse's dimension and fact tables to the archive, by default under the next load number.

    Raises ConstraintError without changing anything on duplicate keys, such as when a load is appended twice.
    """
    spark = archive_store.spark
    tables = (ARCHIVED_DIMENSION, ARCHIVED_FACTS)
    existing_dfs = {
        table: read_folders(spark, table, archive_store.folders(table))
        for table in tables
    }
    load_numbers = archive_store.marks.get("loads", [])
    if load_number is None:
        load_number = max(load_numbers, default=0) + 1
    with releasing_intermediates(spark):
        dimension_df = warehouse_store.read(DIMENSION)
        table_df_pairs = zip(
            (*tables, UNARCHIVED_FACTS),
            (dimension_df, *split_orphans(dimension_df, warehouse_store.read(FACTS))),
        )
        new_dfs = {
            table: conform_to_schema(
                df.withColumn(_LOAD_NUMBER_FIELD.name, F.lit(load_number)), table.fields
            )
            for table, df in table_df_pairs
        }
        enforce_constraints(
            {table: existing_dfs[table].union(new_dfs[table]) for table in tables},
            within=_LOAD_NUMBER_FIELD.name,
        )
        archive_store.publish(
            append=new_dfs, marks={"loads": sorted({*load_numbers, load_number})}
        )


def reload_star(
    dimension_df: DataFrame, facts_df: DataFrame, warehouse_store: Store
) -> None:
    """Atomically replace the dimension and fact tables. Duplicate keys raise ConstraintError before publishing."""
    with releasing_intermediates(warehouse_store.spark):
        facts_df, orphans_df = split_orphans(dimension_df, facts_df)
        enforce_constraints({DIMENSION: dimension_df, FACTS: facts_df})
        warehouse_store.publish(
            {DIMENSION: dimension_df, FACTS: facts_df, ORPHAN_FACTS: orphans_df}
        )


def roll_back(archive_store: Store, load_number: int, warehouse_store: Store) -> None:
    """Restore the star schema from an archived load. An unknown load number raises rather than emptying it."""
    if load_number not in archive_store.marks.get("loads", []):
        raise FileNotFoundError(
            f"There is no load {load_number} in {archive_store.location}."
        )
    dimension_df, facts_df = (
        archive_store.read(table).filter(F.col(_LOAD_NUMBER_FIELD.name) == load_number)
        for table in (ARCHIVED_DIMENSION, ARCHIVED_FACTS)
    )
    reload_star(dimension_df, facts_df, warehouse_store)


def warehouse_archive_rollback(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Archive a copy of the star schema before and after a refresh, roll back, and return archived and live facts.

    Also attempts to append the second load again, which the archive must reject.
    """
    live_store = Store(spark, location).copy(STAR_TABLES, warehouse)
    archive_store = Store(spark, archive)
    append_load(live_store, archive_store, 1)
    with suppress(RefreshRefused):
        refresh(Sources.read(spark, location), live_store.location)
    live_store = Store(spark, live_store.location)
    append_load(live_store, archive_store, 2)
    try:
        append_load(live_store, archive_store, 2)
    except ConstraintError as error:
        log.info("The repeated load was refused: %s", error)
    roll_back(archive_store, 1, live_store)

    archived_df = skew_join(
        archive_store.read(ARCHIVED_FACTS),
        archive_store.read(ARCHIVED_DIMENSION),
        [_LOAD_NUMBER_FIELD.name, "id_pais"],
        "left",
    )
    facts_by_store = {
        "archive": archived_df,
        "live": join_star(*map(live_store.read, STAR_TABLES), "left").withColumn(
            _LOAD_NUMBER_FIELD.name, F.lit(1)
        ),
    }
    return union_all(
        df.select(
            F.lit(name).alias("stored_in"),
            _LOAD_NUMBER_FIELD.name,
            "id_hecho",
            "id_pais",
            *RECORD_COLUMNS,
        )
        for name, df in facts_by_store.items()
    )
