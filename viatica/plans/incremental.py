"""Update stored records incrementally by reprocessing only the country names that have new documents.

Each load appends the records for the changed names under its load number and tracks those names. Their
older rows are then filtered out on read, so write volume is proportional to the change. ``compact_records``
rewrites the table without the superseded rows.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.model import RECORD_FIELDS
from viatica.operators.columns import union_all
from viatica.operators.joins import skew_join, translate
from viatica.plans.integrate import Sources, integrate
from viatica.scratch import materialize, releasing_intermediates
from viatica.sources.store import Store
from viatica.tables import Table, fields

RECORDS = Table("records", (*RECORD_FIELDS, *fields(load_number="int")))
REPROCESSED_NAMES = Table(
    "redone_names", fields(nombre_pais="string", load_number="int")
)


def load_increment(
    sources: Sources, store: Store, until: datetime | None = None
) -> None:
    """Update the records from documents inserted before ``until`` (all documents by default).

    The store persists a watermark, so repeating a load is a no-op. Documents must not arrive late with
    an ``insertado_en`` before the watermark; if they can be delayed, pass an ``until`` that allows for
    the delay. Changes to the source tables or the alias table require a full load into a new store.
    """
    until = until or _get_next_watermark(sources)
    stored_watermark = store.marks.get("documents_read_until")
    since = datetime.fromisoformat(stored_watermark) if stored_watermark else None
    if since and until <= since:
        return

    load_number = store.marks.get("load_number", 0) + 1
    load_cols = {"load_number": F.lit(load_number)}
    marks = {"documents_read_until": until.isoformat(), "load_number": load_number}
    sources = replace(
        sources,
        cost_documents=sources.cost_documents.filter(
            _inserted_at_predicate("<", until)
        ),
        big_mac_documents=sources.big_mac_documents.filter(
            _inserted_at_predicate("<", until)
        ),
    )
    if since is None:
        initial_load = store.stage(RECORDS, integrate(sources).withColumns(load_cols))
        store.commit({RECORDS: [initial_load], REPROCESSED_NAMES: []}, marks)
        return
    with releasing_intermediates(store.spark):
        changed_names_df = materialize(_find_changed_names(sources, since))
        reprocessed_df = integrate(_filter_sources_by_name(sources, changed_names_df))
        store.publish(
            append={
                RECORDS: reprocessed_df.withColumns(load_cols),
                REPROCESSED_NAMES: changed_names_df.withColumns(load_cols),
            },
            marks=marks,
        )


def read_current_records(store: Store) -> DataFrame:
    """Read the stored records, excluding those superseded by a later load."""
    latest_loads_df = (
        store.read(REPROCESSED_NAMES)
        .groupBy("nombre_pais")
        .agg(F.max("load_number").alias("last_load"))
    )
    records_df = skew_join(
        store.read(RECORDS), latest_loads_df, ["nombre_pais"], "left"
    )
    return records_df.filter("last_load IS NULL OR load_number = last_load").select(
        *RECORDS.columns
    )


def compact_records(store: Store) -> None:
    """Rewrite the table with only its current rows, without changing what readers see."""
    store.commit(
        {
            RECORDS: [store.stage(RECORDS, read_current_records(store))],
            REPROCESSED_NAMES: [],
        }
    )


def incremental_refresh(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    backfill_until: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Backfill up to ``backfill_until``, load newer documents incrementally, and return the current records."""
    sources = Sources.read(spark, location)
    store = Store(spark, output)
    load_increment(sources, store, backfill_until)
    load_increment(sources, store)
    return read_current_records(store)


def _inserted_at_predicate(comparison: str, timestamp: datetime) -> str:
    return f"insertado_en {comparison} TIMESTAMP_NTZ '{timestamp.isoformat()}'"


def _select_insert_times(sources: Sources) -> DataFrame:
    return union_all([sources.cost_documents, sources.big_mac_documents]).select(
        "pais", "insertado_en"
    )


def _get_next_watermark(sources: Sources) -> datetime:
    max_inserted_at = (
        _select_insert_times(sources).agg(F.max("insertado_en")).first()[0]
    )
    return (
        max_inserted_at + timedelta(microseconds=1) if max_inserted_at else datetime.min
    )


def _find_changed_names(sources: Sources, since: datetime) -> DataFrame:
    raw_names_df = (
        _select_insert_times(sources)
        .filter(_inserted_at_predicate(">=", since))
        .filter("pais IS NOT NULL")
        .select("pais")
    )
    return (
        translate(raw_names_df.distinct(), "pais", sources.aliases)
        .toDF("nombre_pais")
        .distinct()
    )


def _filter_sources_by_name(sources: Sources, names_df: DataFrame) -> Sources:
    """Filter the sources to the given names and their aliases, dropping other documents before JSON parsing."""
    aliases_df = sources.aliases.join(
        names_df.toDF("nombre_destino"), "nombre_destino", "left_semi"
    ).select("nombre_origen")
    name_variants_df = names_df.union(aliases_df).toDF("pais")
    return replace(
        sources,
        countries=sources.countries.join(names_df, "nombre_pais", "left_semi"),
        cost_documents=skew_join(
            sources.cost_documents, name_variants_df, ["pais"], "left_semi"
        ),
        big_mac_documents=skew_join(
            sources.big_mac_documents, name_variants_df, ["pais"], "left_semi"
        ),
    )
