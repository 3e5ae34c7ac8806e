"""Linear regressions of daily cost by continent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viatica.functions.numbers import log_scale
from viatica.operators.correlation import fit_least_squares
from viatica.operators.median_regression import fit_median_regression
from viatica.reports.daily_cost import COST
from viatica.reports.distribution import (
    CONTINENT_KEY,
    read_points_with_continent_and_cost,
)


def population_cost_regression(spark: SparkSession, warehouse: str) -> DataFrame:
    """Regress cost on log10 population by least squares. The slope is the cost change per tenfold population increase."""
    points = read_points_with_continent_and_cost(spark, warehouse).withColumn(
        "log10_population", log_scale("poblacion")
    )
    return fit_least_squares(points, CONTINENT_KEY, "log10_population", COST)


def robust_cost_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Regress cost on the Big Mac price by least absolute deviations, which is robust to mistyped costs."""
    return fit_median_regression(
        read_points_with_continent_and_cost(spark, warehouse),
        CONTINENT_KEY,
        "precio_big_mac",
        COST,
    )
