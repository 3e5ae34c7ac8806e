"""Analysis steps: chart coordinates, summary statistics and selection of the points to label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viatica.functions import numbers
from viatica.functions.missing import all_not_null
from viatica.model import COST_COLUMNS, FACTS, STAR_TABLES
from viatica.operators import boxplot
from viatica.operators.columns import cast_to_double
from viatica.operators.quantiles import (
    MEDIAN,
    compute_column_quantiles,
    build_histogram,
    compute_global_quantiles,
    compute_quantiles,
)
from viatica.reports.daily_cost import (
    COST,
    POINT_COLUMNS,
    read_daily_costs,
    read_points,
    with_cost,
)
from viatica.reports.discrepancy import MEDIANS, cost_discrepancy_report
from viatica.reports.distribution import CONTINENT_KEY, build_cost_histogram
from viatica.reports.population import HIGH_COST_QUANTILE, population_cost_report
from viatica.sources.store import Store

POINTS_QUERY = f"""
    SELECT id_hecho, nombre_pais, continente, poblacion, precio_big_mac, {" + ".join(COST_COLUMNS)} AS {COST}
    FROM {{hechos_indicadores_pais}} JOIN {{dim_pais}} USING (id_pais)"""


def sql_query_scan(
    spark: SparkSession, warehouse: str, query: str = POINTS_QUERY
) -> DataFrame:
    """Run Spark SQL against a snapshot of the star schema. The default query returns the chart points."""
    return Store(spark, warehouse).sql(query, *STAR_TABLES)


def row_sum(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each fact's four costs and their sum, including facts without a dimension row."""
    return with_cost(Store(spark, warehouse).read(FACTS)).select(
        "id_hecho", *COST_COLUMNS, COST
    )


def log_scale(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each fact's log10 population for the population axis."""
    log_population = numbers.log_scale("poblacion").alias("log10_population")
    return (
        Store(spark, warehouse)
        .read(FACTS)
        .select("id_hecho", "poblacion", log_population)
    )


def not_null_guard(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check whether each point has both coordinates for each scatter chart. Only such points can be flagged."""
    return read_points(spark, warehouse).select(
        "id_hecho",
        all_not_null(COST, "precio_big_mac").alias("on_discrepancy_chart"),
        all_not_null(COST, "poblacion").alias("on_population_chart"),
    )


def global_median(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the two exact medians that divide the discrepancy chart into quadrants."""
    return cast_to_double(
        compute_column_quantiles(
            read_points(spark, warehouse), [], [COST, "precio_big_mac"], MEDIAN
        ),
        "median",
    )


def global_quantile(spark: SparkSession, warehouse: str, p: float = 0.85) -> DataFrame:
    """Compute the exact daily cost quantile used as the high-cost threshold."""
    return cast_to_double(
        compute_column_quantiles(
            read_points(spark, warehouse), [], [COST], {"threshold": p}
        ),
        "threshold",
    )


def attach_global_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Add the three global statistics that each point is compared against."""
    points = read_points(spark, warehouse)
    quantile_specs = {**MEDIANS, **HIGH_COST_QUANTILE}
    return cast_to_double(
        points.withColumns(compute_global_quantiles(points, quantile_specs)),
        *quantile_specs,
    )


def median_quadrant_filter(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the points labelled on the discrepancy chart."""
    return (
        cost_discrepancy_report(spark, warehouse)
        .filter("is_discrepant")
        .select(*POINT_COLUMNS)
    )


def threshold_or_quantile_filter(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the points labelled on the population chart."""
    return (
        population_cost_report(spark, warehouse)
        .filter("is_notable")
        .select(*POINT_COLUMNS)
    )


def grouped_median(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the count and exact median of daily costs per continent."""
    return cast_to_double(
        compute_quantiles(
            build_cost_histogram(read_points(spark, warehouse)), CONTINENT_KEY, MEDIAN
        ),
        "median",
    )


def rank_groups_by_median(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank continents by median cost, which determines their order in the box plot."""
    return boxplot.rank_by_median(
        grouped_median(spark, warehouse), CONTINENT_KEY, "group_rank"
    )


def box_summary(
    spark: SparkSession, warehouse: str, by: str = "region", measure: str = COST
) -> DataFrame:
    """Compute box plot statistics and fences for any measure and attribute, to drill down into a continent."""
    box_stats = boxplot.box_summary(
        build_histogram(read_daily_costs(spark, warehouse), [by], measure), [by]
    )
    return cast_to_double(
        box_stats,
        "q1",
        "median",
        "q3",
        "fence_low",
        "fence_high",
        "whisker_low",
        "whisker_high",
    )
