"""Reports on the relationship between daily tourist cost and country population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.functions.missing import all_not_null
from viatica.functions.numbers import order_of_magnitude, log_scale
from viatica.operators.columns import cast_to_double
from viatica.operators.quantiles import compute_global_quantiles
from viatica.reports.daily_cost import COST, POINT_COLUMNS, read_points

# A point is flagged as notable if it exceeds this population or this daily cost quantile.
POPULATION_THRESHOLD = 100_000_000
HIGH_COST_QUANTILE = {"cost_p85": (COST, 0.85)}


def flag_notable(
    points: DataFrame, population_threshold: int = POPULATION_THRESHOLD
) -> DataFrame:
    """Flag points whose population and cost are both non-null and at least one exceeds its threshold.

    Requires a ``cost_p85`` column holding the cost threshold.
    """
    is_notable = all_not_null("poblacion", COST) & F.expr(
        f"poblacion > {population_threshold} OR {COST} > cost_p85"
    )
    return cast_to_double(
        points.withColumns(
            {"log10_population": log_scale("poblacion"), "is_notable": is_notable}
        ),
        *HIGH_COST_QUANTILE,
    )


def population_cost_report(
    spark: SparkSession,
    warehouse: str,
    population_threshold: int = POPULATION_THRESHOLD,
) -> DataFrame:
    """Return all facts with log-scaled population, flagging those with a high population or daily cost."""
    points = read_points(spark, warehouse)
    flagged = flag_notable(
        points.withColumns(compute_global_quantiles(points, HIGH_COST_QUANTILE)),
        population_threshold,
    )
    return flagged.select(*POINT_COLUMNS, "log10_population", "cost_p85", "is_notable")


def population_cost_grid(
    spark: SparkSession, warehouse: str, bin_width: int = 10
) -> DataFrame:
    """Bin facts by population order of magnitude and by daily cost in intervals of ``bin_width`` dollars.

    The resulting density grid can be plotted at any data volume.
    """
    return (
        read_points(spark, warehouse)
        .filter(f"{COST} IS NOT NULL AND poblacion > 0")
        .groupBy(
            order_of_magnitude(F.col("poblacion")).alias("population_decade"),
            F.expr(f"bigint(floor({COST} / {bin_width})) * {bin_width} AS cost_from"),
        )
        .agg(
            F.expr("count(*) AS n_facts"),
            F.expr("count(DISTINCT nombre_pais) AS n_countries"),
            F.expr(
                "try_divide(double(sum(precio_big_mac)), count(precio_big_mac)) AS mean_big_mac"
            ),
        )
    )
