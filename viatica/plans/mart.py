"""Export the daily cost view, partitioned by continent, for consumers that do not use this library.

Each partition has a stable path, ``<output>/daily_costs/part=<name>``. A new export is staged and then
renamed into place. Nothing is deleted: replaced partitions are archived under ``<output>/_replaced``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica import filesystem
from viatica.functions.text import safe_folder_name
from viatica.operators.columns import conform_to_schema
from viatica.reports.daily_cost import COST, POINT_FIELDS, read_points
from viatica.scratch import create_scratch_folder
from viatica.sources.store import read_folders
from viatica.tables import Table

MART = Table("daily_costs", POINT_FIELDS)


def export_all(daily_costs: DataFrame, output: str) -> None:
    """Overwrite all partitions. Null and empty continents are written as null to a single partition."""
    _export_partitions(
        daily_costs, output, replaced=_list_partitions(daily_costs.sparkSession, output)
    )


def export_continent(
    daily_costs: DataFrame, output: str, continent: str | None
) -> None:
    """Overwrite one continent's partition, leaving the others unchanged."""
    continent_costs = daily_costs.filter(
        _normalized_continent().eqNullSafe(continent or None)
    )
    _export_partitions(
        continent_costs,
        output,
        replaced=[_get_partition_name(daily_costs.sparkSession, continent)],
    )


def get_continent_path(spark: SparkSession, output: str, continent: str | None) -> str:
    """Return the path of a continent's plain Parquet partition, which exists only if it has facts."""
    return f"{output}/{MART.name}/{_get_partition_name(spark, continent)}"


def continent_mart_export(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Export a warehouse by continent and return reconciliation totals computed from the written files."""
    output = output or create_scratch_folder(spark, "mart")
    export_all(read_points(spark, warehouse), output)
    return (
        read_folders(
            spark,
            MART,
            [
                f"{output}/{MART.name}/{partition}"
                for partition in _list_partitions(spark, output)
            ],
        )
        .groupBy("continente")
        .agg(
            F.count("*").alias("n_facts"),
            F.count_distinct("nombre_pais").alias("n_countries"),
            F.sum(COST).cast("decimal(28,2)").alias("total_cost"),
        )
    )


def _normalized_continent() -> Column:
    return F.expr("nullif(continente, '')")


def _get_partition_name(spark: SparkSession, continent: str | None) -> str:
    return (
        "part="
        + spark.range(1)
        .select(safe_folder_name(F.lit(continent or None).cast("string")))
        .first()[0]
    )


def _list_partitions(spark: SparkSession, output: str) -> list[str]:
    return [
        name
        for name in filesystem.children(spark, f"{output}/{MART.name}")
        if name.startswith("part=")
    ]


def _export_partitions(
    daily_costs: DataFrame, output: str, replaced: Iterable[str]
) -> None:
    """Stage new partitions, archive the ones being replaced, and move the new ones into place.

    Rows are not repartitioned by continent, so a large continent does not bottleneck on a single task.
    """
    spark = daily_costs.sparkSession
    run_id = uuid.uuid4().hex
    staging_dir = f"{output}/_drafts/{run_id}"
    target_dir = f"{output}/{MART.name}"
    archive_dir = f"{output}/_replaced/{run_id}"
    df = conform_to_schema(
        daily_costs.withColumn("continente", _normalized_continent()), MART.fields
    )
    df.withColumn("part", safe_folder_name(_normalized_continent())).write.parquet(
        staging_dir, partitionBy="part"
    )
    staged = filesystem.children(spark, staging_dir)
    existing = _list_partitions(spark, output)
    for partition in sorted({*staged, *replaced}):
        if partition in existing:
            filesystem.move(
                spark, f"{target_dir}/{partition}", f"{archive_dir}/{partition}"
            )
        if partition in staged:
            filesystem.move(
                spark, f"{staging_dir}/{partition}", f"{target_dir}/{partition}"
            )
