"""Reports on places with high tourist costs but low local prices, using the Big Mac price as a proxy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viatica.functions.missing import all_not_null
from viatica.functions.numbers import compare_to_pivot
from viatica.operators.columns import cast_to_double
from viatica.operators.joins import attach_summary
from viatica.operators.quantiles import compute_column_medians, compute_global_quantiles
from viatica.operators.selection import get_top_k_rows
from viatica.reports.daily_cost import COST, read_country_totals, read_points
from viatica.scratch import materialize

MEDIANS = {"median_cost": (COST, 0.5), "median_big_mac": ("precio_big_mac", 0.5)}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000


def flag_discrepant(points: DataFrame) -> DataFrame:
    """Flag rows with an above-median cost and a below-median Big Mac price. Requires both median columns."""
    is_discrepant = F.expr(
        f"({COST} > median_cost AND precio_big_mac < median_big_mac) IS TRUE"
    )
    return cast_to_double(points.withColumn("is_discrepant", is_discrepant), *MEDIANS)


def cost_discrepancy_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all facts with the exact global medians, flagging those with a high cost and a low local price."""
    points = read_points(spark, warehouse)
    return flag_discrepant(
        points.withColumns(compute_global_quantiles(points, MEDIANS))
    )


def approx_discrepancy_report(
    spark: SparkSession, warehouse: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Build ``cost_discrepancy_report`` with approximate medians, which need one pass and no sort."""
    points = read_points(spark, warehouse)
    approx_medians = points.selectExpr(
        *(
            f"approx_percentile(double({column}), {p}, {accuracy}) AS {name}"
            for name, (column, p) in MEDIANS.items()
        )
    ).first()
    return flag_discrepant(
        points.withColumns({name: F.lit(approx_medians[name]) for name in MEDIANS})
    )


def continent_quadrant_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each continent's fact count and share per quadrant, split at the two global medians."""
    points = read_points(spark, warehouse)
    medians = compute_global_quantiles(points, MEDIANS)
    counts = (
        points.filter(all_not_null("continente", COST, "precio_big_mac"))
        .groupBy(
            "continente",
            compare_to_pivot(F.col(COST), medians["median_cost"]).alias("cost_side"),
            compare_to_pivot(F.col("precio_big_mac"), medians["median_big_mac"]).alias(
                "big_mac_side"
            ),
        )
        .agg(F.count("*").alias("n_facts"))
    )
    # Window partitions are small: at most nine rows per continent.
    return counts.withColumn(
        "share",
        F.col("n_facts") / F.sum("n_facts").over(Window.partitionBy("continente")),
    )


def country_discrepancy_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flag discrepant countries within each continent, weighting countries equally regardless of fact count."""
    country_keys = ["continente", "nombre_pais"]
    facts = read_points(spark, warehouse).filter(
        all_not_null(*country_keys, COST, "precio_big_mac")
    )
    country_medians = compute_column_medians(
        facts, country_keys, {"country_cost": COST, "country_big_mac": "precio_big_mac"}
    )
    country_medians = materialize(country_medians.withColumnRenamed("n", "n_facts"))
    continent_medians = compute_column_medians(
        country_medians,
        ["continente"],
        {"continent_cost": "country_cost", "continent_big_mac": "country_big_mac"},
    )
    flagged = attach_summary(
        country_medians, continent_medians.drop("n"), ["continente"]
    ).withColumn(
        "is_discrepant",
        F.expr("country_cost > continent_cost AND country_big_mac < continent_big_mac"),
    )
    return cast_to_double(
        flagged,
        "country_cost",
        "country_big_mac",
        "continent_cost",
        "continent_big_mac",
    )


def top_tourist_premium(spark: SparkSession, warehouse: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries per continent by ratio of daily cost to Big Mac price."""
    totals = read_country_totals(
        spark,
        warehouse,
        f"{COST} IS NOT NULL AND precio_big_mac > 0",
        "count(*) AS n",
        f"sum({COST}) AS cost",
        "sum(precio_big_mac) AS price",
    )
    # Integer cents are exact as doubles, so equal ratios give equal quotients and tie correctly.
    country_ratios = (
        totals.filter(all_not_null("continente", "nombre_pais"))
        .groupBy("continente", "nombre_pais")
        .agg(
            F.expr("sum(n) AS n_facts"),
            F.expr(
                "double(sum(cost) * 100) / double(sum(price) * 100) AS big_macs_per_day"
            ),
        )
    )
    top_countries = get_top_k_rows(
        country_ratios,
        ["continente"],
        [F.desc("big_macs_per_day"), "nombre_pais"],
        k,
        "premium_rank",
    )
    return top_countries.select(
        "continente", "premium_rank", "nombre_pais", "n_facts", "big_macs_per_day"
    )
