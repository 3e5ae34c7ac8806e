"""Base view for the reports: facts joined to the country dimension, with the daily tourist cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.functions.numbers import row_sum
from viatica.model import COST_COLUMNS, DIMENSION, FACTS, MONEY_TYPE, MONEY_SUM_TYPE
from viatica.operators.columns import conform_to_schema
from viatica.plans.star import read_star
from viatica.sources.database import Database
from viatica.sources.store import Store
from viatica.tables import fields

COST = "costo_turistico_diario"

# A point is a fact row projected to the columns used in charts.
POINT_FIELDS = fields(
    id_hecho="bigint",
    nombre_pais="string",
    continente="string",
    poblacion="bigint",
    precio_big_mac=MONEY_TYPE,
    costo_turistico_diario=MONEY_SUM_TYPE,
)
POINT_COLUMNS = tuple(field.name for field in POINT_FIELDS)

POINTS_PUSHDOWN_QUERY = f"""
    SELECT "id_hecho", "nombre_pais", "continente", "poblacion", "precio_big_mac",
           {" + ".join(f'"{name}"' for name in COST_COLUMNS)} AS "{COST}"
    FROM {FACTS.name} JOIN {DIMENSION.name} USING ("id_pais")"""


def with_cost(facts: DataFrame) -> DataFrame:
    """Add the daily cost: the exact sum of the four cost categories, or null if any is null."""
    return facts.withColumn(COST, row_sum(*COST_COLUMNS))


def read_daily_costs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read all star schema columns and add the daily cost. Facts without a dimension row are dropped."""
    return with_cost(read_star(Store(spark, warehouse)))


def read_points(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read one chart point per fact from a stored warehouse."""
    return read_daily_costs(spark, warehouse).select(*POINT_COLUMNS)


def query_points(database: Database) -> DataFrame:
    """Read chart points from a relational warehouse, pushing the join and sum down to the database."""
    return conform_to_schema(
        database.query(POINTS_PUSHDOWN_QUERY, split_by=FACTS), POINT_FIELDS
    )


def read_country_totals(
    spark: SparkSession, warehouse: str, condition: str, *agg_exprs: str
) -> DataFrame:
    """Aggregate the facts matching ``condition`` by country and join the result to the dimension.

    Aggregating before the join shuffles one row per country instead of one per fact.
    """
    store = Store(spark, warehouse)
    totals = (
        with_cost(store.read(FACTS))
        .filter(condition)
        .groupBy("id_pais")
        .agg(*map(F.expr, agg_exprs))
    )
    return totals.join(store.read(DIMENSION), "id_pais")


def daily_cost_view(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the country name, continent, population, Big Mac price and daily cost for each fact."""
    return read_points(spark, warehouse).drop("id_hecho")
