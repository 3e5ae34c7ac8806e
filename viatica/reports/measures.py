"""Profiling reports for warehouse measures: quantiles, correlations and regional averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.functions.numbers import log_scale
from viatica.model import CATEGORIES, COST_COLUMNS, FACTS, MEASURE_COLUMNS
from viatica.operators.columns import cast_to_double, melt, add_missing_labels
from viatica.operators.correlation import compute_correlations
from viatica.operators.quantiles import QUARTILES, compute_column_quantiles
from viatica.reports.daily_cost import COST, read_country_totals, with_cost
from viatica.sources.store import Store

PROFILE_QUANTILES = {"lowest": 0, **QUARTILES, "p85": 0.85, "highest": 1}


def measure_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the exact min, max, quartiles and 85th percentile of every measure and the daily cost."""
    measures = [*MEASURE_COLUMNS, COST]
    facts = Store(spark, warehouse).read(FACTS)
    quantiles = compute_column_quantiles(
        cast_to_double(with_cost(facts), *measures), [], measures, PROFILE_QUANTILES
    )
    profile = add_missing_labels(quantiles, "measure", measures).fillna({"n": 0})
    return profile.select(
        "measure",
        "n",
        (facts.agg(F.count("*")).scalar() - F.col("n")).alias("n_null"),
        *PROFILE_QUANTILES,
    )


def measure_correlations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute linear and rank correlations of daily cost with log population, ageing rate and Big Mac price."""
    measures = ["log10_poblacion", "tasa_envejecimiento", "precio_big_mac"]
    facts = with_cost(Store(spark, warehouse).read(FACTS)).withColumn(
        "log10_poblacion", log_scale("poblacion")
    )
    pairs = melt(
        cast_to_double(facts, COST, *measures), [COST], measures
    ).withColumnRenamed("value", "x")
    return add_missing_labels(
        compute_correlations(pairs, ["measure"], "x", COST), "measure", measures
    ).fillna({"n": 0})


def cost_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Roll up mean costs by category and population-weighted daily cost at region, continent and world grain."""
    totals = read_country_totals(
        spark,
        warehouse,
        f"{COST} IS NOT NULL",
        "count(*) AS n",
        *(
            f"sum({column}) AS {category}"
            for category, column in zip(CATEGORIES, COST_COLUMNS)
        ),
        f"sum({COST}) AS cost",
        f"sum(double({COST}) * poblacion) FILTER (WHERE poblacion > 0) AS cost_by_people",
        "sum(double(poblacion)) FILTER (WHERE poblacion > 0) AS people",
    )
    rolled_up = totals.rollup("continente", "region").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'region' WHEN 1 THEN 'continent' ELSE 'world' END AS grain"
        ),
        F.expr("sum(n) AS n_facts"),
        F.expr("count(DISTINCT nombre_pais) AS n_countries"),
        *(
            F.expr(f"double(sum({name})) / sum(n) AS mean_{name}")
            for name in (*CATEGORIES, "cost")
        ),
        F.expr("sum(cost_by_people) / sum(people) AS weighted_cost"),
    )
    return rolled_up.selectExpr("grain", "* EXCEPT (grain)")
