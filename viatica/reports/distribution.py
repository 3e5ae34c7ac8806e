"""Reports on the daily cost distribution by continent and region.

All of these reports exclude facts with a null cost or a null grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.functions.missing import all_not_null
from viatica.operators.boxplot import (
    box_summary,
    compute_iqr_fences,
    outlier_side,
    rank_by_median,
    remove_outliers_iteratively,
)
from viatica.operators.columns import cast_to_double, conform_to_schema
from viatica.operators.joins import attach_summary, skew_join
from viatica.operators.ordering import add_row_numbers
from viatica.operators.quantiles import (
    MEDIAN,
    build_histogram,
    interpolate_quantiles,
    compute_quantiles,
)
from viatica.operators.selection import stratified_sample
from viatica.reports.daily_cost import COST, read_daily_costs, read_points
from viatica.reports.discrepancy import SKETCH_ACCURACY
from viatica.scratch import materialize
from viatica.tables import Table, fields, fields_of_type

CONTINENT_KEY = ("continente",)

CONTINENT_BOX_STATS = Table(
    "continent_distribution",
    (
        *fields(continente="string", group_rank="bigint", n="bigint"),
        *fields_of_type("double", "q1", "median", "q3", "whisker_low", "whisker_high"),
        *fields(n_outliers="bigint"),
    ),
)


def read_points_with_continent_and_cost(
    spark: SparkSession, warehouse: str
) -> DataFrame:
    """Read the points with a non-null continent and cost."""
    return read_points(spark, warehouse).filter(all_not_null("continente", COST))


def build_cost_histogram(points: DataFrame) -> DataFrame:
    """Count facts by continent and daily cost."""
    return build_histogram(points, CONTINENT_KEY, COST)


def compute_continent_fences(points: DataFrame) -> DataFrame:
    """Compute the exact IQR outlier fences for each continent's daily cost."""
    return compute_iqr_fences(build_cost_histogram(points), CONTINENT_KEY).select(
        "continente", "fence_low", "fence_high"
    )


def compute_continent_box_stats(points: DataFrame) -> DataFrame:
    """Compute exact box plot statistics and fences, ranking continents by descending median cost."""
    return rank_by_median(
        box_summary(build_cost_histogram(points), CONTINENT_KEY),
        CONTINENT_KEY,
        "group_rank",
    )


def continent_distribution_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return box plot statistics for daily cost by continent: quartiles, whiskers and outlier count."""
    return conform_to_schema(
        compute_continent_box_stats(read_points(spark, warehouse)),
        CONTINENT_BOX_STATS.fields,
    )


def box_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    """The facts whose daily cost lies beyond their continent's fences, and on which side."""
    points = read_points(spark, warehouse)
    labelled = attach_summary(
        points, compute_continent_fences(points), CONTINENT_KEY
    ).select(
        "id_hecho",
        "nombre_pais",
        "continente",
        COST,
        "fence_low",
        "fence_high",
        outlier_side(COST).alias("side"),
    )
    return cast_to_double(
        labelled.filter("side IS NOT NULL"), "fence_low", "fence_high"
    )


def ordered_group_points(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return strip plot data per fact: continent rank, rank within the continent and share of cheaper facts.

    Global row numbers are assigned once, ordered by continent and cost. Ranks, shares and medians are
    derived from row number offsets, which avoids sorting a whole continent in a single task.
    """
    sort_columns = ["continente", COST, "id_hecho"]
    numbered = add_row_numbers(
        read_points_with_continent_and_cost(spark, warehouse).select(*sort_columns),
        sort_columns,
        "position",
    )
    tie_groups = materialize(
        numbered.groupBy("continente", COST).agg(
            F.min("position").alias("tie_start"), F.count("*").alias("size")
        )
    )
    continent_offsets = tie_groups.groupBy("continente").agg(
        F.min("tie_start").alias("start"), F.sum("size").alias("n")
    )
    ranked_costs = skew_join(tie_groups, continent_offsets, CONTINENT_KEY).selectExpr(
        "*", f"{COST} AS value", "tie_start - start AS n_below"
    )
    continent_ranks = rank_by_median(
        interpolate_quantiles(ranked_costs, ["continente", "start"], MEDIAN),
        CONTINENT_KEY,
        "group_rank",
    )
    return skew_join(
        skew_join(numbered, tie_groups, ["continente", COST]),
        continent_ranks,
        CONTINENT_KEY,
    ).selectExpr(
        "id_hecho",
        "continente",
        "group_rank",
        "position - start + 1 AS point_rank",
        COST,
        "(tie_start - start) / n AS share_cheaper",
    )


def region_median_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank regions by exact median daily cost, overall and within their continent."""
    region_keys = ["continente", "region"]
    facts = read_daily_costs(spark, warehouse).filter(all_not_null(*region_keys, COST))
    country_counts = facts.groupBy(*region_keys).agg(
        F.count_distinct("nombre_pais").alias("n_countries")
    )
    region_stats = compute_quantiles(
        build_histogram(facts, region_keys, COST), region_keys, MEDIAN
    ).join(country_counts, region_keys)
    # Window partitions are small: one row per region in each continent.
    return rank_by_median(region_stats, region_keys, "overall_rank").selectExpr(
        *region_keys,
        "n AS n_facts",
        "n_countries",
        "double(median) AS median_cost",
        "overall_rank",
        "bigint(row_number() OVER (PARTITION BY continente ORDER BY overall_rank)) AS rank_in_continent",
    )


def iterative_outlier_trim(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each continent's cost range after iteratively removing outliers until none remain."""
    trimmed = remove_outliers_iteratively(
        build_cost_histogram(read_points(spark, warehouse)), CONTINENT_KEY
    )
    return trimmed.selectExpr(
        "continente",
        "passes AS rounds",
        "n_kept",
        "n_removed",
        "lowest",
        "highest",
        "double(median) AS median_cost",
    )


def approx_continent_quantiles(
    spark: SparkSession,
    warehouse: str,
    percentiles: Sequence[int] = (25, 50, 75, 85),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute approximate daily cost percentiles using one mergeable sketch per continent."""
    estimates = F.percentile_approx(
        F.col(COST).cast("double"),
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    return (
        read_points_with_continent_and_cost(spark, warehouse)
        .groupBy("continente")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
                "percent", "estimate"
            ),
        )
        .select("continente", "percent", "n", "estimate")
    )


def stratified_plot_sample(
    spark: SparkSession, warehouse: str, sample_size: int = 500
) -> DataFrame:
    """Sample up to ``sample_size`` facts per continent for plotting, weighted to represent all of its facts."""
    return stratified_sample(
        read_points_with_continent_and_cost(spark, warehouse),
        CONTINENT_KEY,
        "id_hecho",
        sample_size,
    )
