"""End-to-end pipeline that runs the seed, refresh and analysis stages, from input files to reports."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from viatica import filesystem
from viatica.model import COLLECTIONS, IDENTITY_COLUMNS, SOURCE_TABLES, STAR_TABLES
from viatica.plans.analyze import analyze_warehouse
from viatica.plans.integrate import Sources
from viatica.plans.refresh import RefreshRefused, refresh
from viatica.plans.seed import seed
from viatica.plans.star import read_star
from viatica.scratch import releasing_intermediates
from viatica.sources.documents import read_export
from viatica.sources.files import read_alias_csv
from viatica.sources.store import Store

log = logging.getLogger(__name__)


class Exports(NamedTuple):
    """Paths to the two collection exports (JSON Lines) and the alias table (CSV)."""

    cost_documents: str
    big_mac_documents: str
    aliases_csv: str


def run_all(
    spark: SparkSession,
    ageing_csv: str,
    cost_csv: str,
    documents: str | Exports,
    output: str,
    multiline: bool = False,
) -> DataFrame:
    """Seed ``output/sources``, refresh ``output/warehouse`` and write ``output/reports``.

    ``documents`` is a location holding both collections and the alias table, or the ``Exports`` of their
    raw exports. Each stage reads the previous stage's output, so an interrupted run can be restarted without
    seeding the same files twice. If the refresh is rejected, the reports reflect the unchanged warehouse.
    Returns every fact with its flags.
    """
    warehouse = f"{output}/warehouse"
    source_store = seed(
        spark, ageing_csv, cost_csv, f"{output}/sources", multiline=multiline
    )
    paths = documents if isinstance(documents, Exports) else [documents]
    version = f"{source_store.version}:{filesystem.fingerprint(spark, *paths)}"
    Store(spark, warehouse).create(*STAR_TABLES)
    with releasing_intermediates(spark):
        if isinstance(documents, Exports):
            sources = _read_exports(
                source_store,
                documents,
                Store(spark, f"{warehouse}/quarantine"),
                multiline,
            )
        else:
            sources = Sources.read(spark, source_store.location, documents)
        try:
            refresh(sources, warehouse, work=f"{output}/work", sources_version=version)
        except RefreshRefused as error:
            log.warning("The warehouse was left as it was: %s", error)
    return analyze_warehouse(spark, warehouse, f"{output}/reports")


def with_attributes(flags_df: DataFrame, output: str) -> DataFrame:
    """Enrich the result of ``run_all`` with each fact's capital and region from the warehouse it wrote."""
    attributes_df = read_star(
        Store(flags_df.sparkSession, f"{output}/warehouse")
    ).select("id_hecho", *IDENTITY_COLUMNS)
    return attributes_df.join(flags_df.drop(*IDENTITY_COLUMNS), "id_hecho")


def _read_exports(
    source_store: Store, export_paths: Exports, quarantine_store: Store, multiline: bool
) -> Sources:
    spark = source_store.spark
    collection_dfs = [
        read_export(spark, path, collection, quarantine_store)
        for path, collection in zip(export_paths, COLLECTIONS)
    ]
    aliases_df = read_alias_csv(spark, export_paths.aliases_csv, multiline)
    return Sources(*map(source_store.read, SOURCE_TABLES), *collection_dfs, aliases_df)
