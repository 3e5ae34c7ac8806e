"""Recurring analysis job that writes the report tables for the three warehouse charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.operators.boxplot import outlier_side
from viatica.operators.joins import skew_join
from viatica.operators.quantiles import compute_global_quantiles
from viatica.reports.daily_cost import COST, POINT_FIELDS, read_points
from viatica.reports.discrepancy import MEDIANS, flag_discrepant
from viatica.reports.distribution import (
    CONTINENT_BOX_STATS,
    compute_continent_box_stats,
)
from viatica.reports.population import HIGH_COST_QUANTILE, flag_notable
from viatica.scratch import materialize, releasing_intermediates
from viatica.session import run_concurrently
from viatica.sources.store import Store
from viatica.tables import Table, fields

COST_DISCREPANCY = Table(
    "cost_discrepancy",
    (
        *POINT_FIELDS,
        *fields(median_cost="double", median_big_mac="double", is_discrepant="boolean"),
    ),
)
POPULATION_COST = Table(
    "population_cost",
    (
        *POINT_FIELDS,
        *fields(log10_population="double", cost_p85="double", is_notable="boolean"),
    ),
)
FACT_FLAGS = Table(
    "fact_flags",
    (
        *POINT_FIELDS,
        *fields(
            is_discrepant="boolean",
            is_notable="boolean",
            group_rank="bigint",
            is_outlier="boolean",
        ),
    ),
)
REPORTS = (COST_DISCREPANCY, POPULATION_COST, CONTINENT_BOX_STATS, FACT_FLAGS)


def analyze(points_df: DataFrame, report_store: Store) -> None:
    """Overwrite the three report tables and the table that combines their flags for each fact.

    ``points_df`` is read once and all tables are published in one version, so they reflect the same
    warehouse snapshot even during a concurrent refresh.
    """
    with releasing_intermediates(report_store.spark):
        points_df = materialize(points_df)
        statistics, box_stats_df = run_concurrently(
            report_store.spark,
            lambda: compute_global_quantiles(
                points_df, {**MEDIANS, **HIGH_COST_QUANTILE}
            ),
            lambda: compute_continent_box_stats(points_df),
        )
        flagged_df = flag_notable(flag_discrepant(points_df.withColumns(statistics)))
        enriched_df = skew_join(flagged_df, box_stats_df, ["continente"], "left")
        reports = {
            COST_DISCREPANCY: flagged_df,
            POPULATION_COST: flagged_df,
            CONTINENT_BOX_STATS: box_stats_df,
            FACT_FLAGS: enriched_df.withColumn(
                "is_outlier", F.isnotnull(outlier_side(COST))
            ),
        }
        report_store.publish(reports)


def analyze_warehouse(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write the reports for a stored warehouse to ``output`` and return each fact with its flags."""
    report_store = Store(spark, output)
    analyze(read_points(spark, warehouse), report_store)
    return report_store.read(FACT_FLAGS)
