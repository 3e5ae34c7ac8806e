"""Historical reports based on document observation times, which the warehouse snapshot does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viatica.functions.missing import all_not_null
from viatica.model import ALIASES, ATTRIBUTE_COLUMNS, COLLECTIONS, COST_DOCUMENTS
from viatica.operators.joins import translate
from viatica.operators.quantiles import build_histogram, compute_quantiles
from viatica.operators.temporal import asof_join, build_validity_periods
from viatica.sources.documents import with_big_mac_price, with_daily_cost
from viatica.sources.store import Store, read_tables


def price_asof_join(spark: SparkSession, location: str) -> DataFrame:
    """Join each cost document to the Big Mac price as of its observation time.

    Ties on observation time go to the most recently inserted price, so corrections take precedence.
    """
    costs, prices, aliases = read_tables(spark, location, *COLLECTIONS, ALIASES)
    costs = translate(
        costs.select("doc_id", "pais", "observado_en"), "pais", aliases, "doc_id"
    )
    prices = translate(
        with_big_mac_price(prices).filter("precio_big_mac IS NOT NULL"), "pais", aliases
    )
    return asof_join(
        costs, prices, ["pais"], "observado_en", ["insertado_en", "doc_id"], "price"
    ).selectExpr(
        *costs.columns,
        "price.doc_id AS big_mac_doc_id",
        "price.observado_en AS price_observado_en",
        "price.precio_big_mac",
    )


def country_attribute_history(spark: SparkSession, location: str) -> DataFrame:
    """Build validity periods (SCD Type 2) for each country's capital, continent and region by observation time."""
    documents, aliases = read_tables(spark, location, COST_DOCUMENTS, ALIASES)
    complete_documents = documents.filter(
        all_not_null("pais", "observado_en", *ATTRIBUTE_COLUMNS)
    )
    observations = translate(complete_documents, "pais", aliases, "doc_id")
    periods = build_validity_periods(
        observations, ["pais"], "observado_en", ["doc_id"], ATTRIBUTE_COLUMNS
    )
    return periods.withColumnsRenamed({"pais": "nombre_pais", "n_rows": "n_documents"})


def monthly_cost_inflation(spark: SparkSession, location: str) -> DataFrame:
    """Compute the exact median daily cost and its year-over-year ratio by continent and observation month."""
    group_keys = ["continente", "month_start"]
    documents = with_daily_cost(Store(spark, location).read(COST_DOCUMENTS))
    documents_with_month = documents.withColumn(
        "month_start", F.expr("trunc(date(observado_en), 'month')")
    )
    histogram = build_histogram(documents_with_month, group_keys, "daily_cost")
    # Window partitions are small: one row per month for each continent.
    prior_year_window = (
        Window.partitionBy("continente")
        .orderBy(F.expr("12 * year(month_start) + month(month_start)"))
        .rangeBetween(-12, -12)
    )
    return (
        compute_quantiles(histogram, group_keys, {"median_cost": 0.5})
        .withColumn("earlier", F.max("median_cost").over(prior_year_window))
        .selectExpr(
            *group_keys,
            "n AS n_documents",
            "median_cost",
            "if(earlier > 0, median_cost / earlier, NULL) AS yearly_ratio",
        )
    )
