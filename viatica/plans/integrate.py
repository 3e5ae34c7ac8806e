"""Integrate the source tables and both document collections into complete country records.

The three sources share no ID, so country name is the join key. Documents may use a foreign or former
name, so their names are mapped once through the alias table; after that, names must match exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.functions.missing import all_not_null
from viatica.functions.numbers import round_half_even, row_mean
from viatica.model import (
    ALIASES,
    ATTRIBUTE_COLUMNS,
    CATEGORIES,
    COLLECTIONS,
    COST_DOCUMENTS,
    COUNTRIES,
    RECORD_COLUMNS,
    SOURCE_TABLES,
)
from viatica.operators.joins import (
    join_children,
    outer_join,
    salted_join,
    skew_join,
    translate,
)
from viatica.operators.selection import get_latest_rows
from viatica.scratch import materialize
from viatica.sizing import sample_for_planning
from viatica.sources.documents import with_big_mac_price, with_prices
from viatica.sources.store import read_tables
from viatica.tables import Table

# Business rules: the candidate source columns for each record column, highest priority first.
# Columns ending in _rel are relational, and those ending in _doc come from a document.
SOURCE_PRIORITIES = {
    "capital": ("capital_rel", "capital_doc"),
    "continente": ("continente_rel", "continente_doc"),
    "region": ("region_rel", "region_doc"),
    "poblacion": ("poblacion_rel", "poblacion_doc"),
    "tasa_envejecimiento": ("tasa_rel",),
    "costo_hospedaje_promedio": ("hospedaje_doc",),
    "costo_comida_promedio": ("comida_doc", "comida_rel"),
    "costo_transporte_promedio": ("transporte_doc",),
    "costo_entretenimiento_promedio": ("entretenimiento_doc", "entretenimiento_rel"),
    "precio_big_mac": ("precio_doc",),
}

# Disambiguate the columns that both indicator tables share before joining them.
AGEING_RENAMES = {"id_registro": "id_registro_env", "poblacion": "poblacion_env"}
COST_INDICATOR_RENAMES = {
    "id_registro": "id_registro_costos",
    "poblacion": "poblacion_costos",
}

# Sort keys for document recency. A document without an observation time sorts as the oldest.
RECENCY_ORDER = ("observado_en", "insertado_en", "doc_id")


@dataclass(frozen=True)
class Sources:
    """Input DataFrames for integration, with the schemas declared in ``viatica.model``."""

    countries: DataFrame
    ageing: DataFrame
    cost_indicators: DataFrame
    cost_documents: DataFrame
    big_mac_documents: DataFrame
    aliases: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, location: str, documents_location: str | None = None
    ) -> Sources:
        """Read all inputs from ``location``, using ``documents_location`` for collections and aliases if given."""
        tables = read_tables(spark, location, *SOURCE_TABLES)
        return cls(
            *tables,
            *read_tables(spark, documents_location or location, *COLLECTIONS, ALIASES),
        )

    def by_table(self) -> dict[Table, DataFrame]:
        """Return the DataFrames keyed by table definition, for validation or storage."""
        return dict(zip((*SOURCE_TABLES, *COLLECTIONS, ALIASES), vars(self).values()))


def join_indicators(
    countries: DataFrame, ageing: DataFrame, cost_indicators: DataFrame
) -> DataFrame:
    """Left join countries to both indicator tables, producing one row per combination of indicators."""
    indicators = [
        ageing.withColumnsRenamed(AGEING_RENAMES),
        cost_indicators.withColumnsRenamed(COST_INDICATOR_RENAMES),
    ]
    return join_children(countries, indicators, "id_pais")


def with_population(indicators: DataFrame) -> DataFrame:
    """Add ``poblacion``, the mean of both populations rounded to an integer, to ``join_indicators`` output."""
    return indicators.withColumn(
        "poblacion", round_half_even(row_mean("poblacion_env", "poblacion_costos"))
    )


def build_relational_candidates(sources: Sources) -> DataFrame:
    """Return the candidate values from the source tables for each country name."""
    return with_population(
        join_indicators(sources.countries, sources.ageing, sources.cost_indicators)
    ).selectExpr(
        "nombre_pais",
        "id_pais",
        *(f"{name} AS {name}_rel" for name in (*ATTRIBUTE_COLUMNS, "poblacion")),
        "tasa_de_envejecimiento AS tasa_rel",
        "double(costo_promedio_comida) AS comida_rel",
        "double(costo_promedio_entretenimiento) AS entretenimiento_rel",
    )


def cost_side(sources: Sources) -> DataFrame:
    """Return the candidate values from the cost documents for each country name."""
    return _select_cost_candidates(
        translate(
            with_prices(sources.cost_documents), "pais", sources.aliases, "doc_id"
        )
    )


def big_mac_side(sources: Sources) -> DataFrame:
    """Return the candidate prices from the Big Mac documents for each country name."""
    return _select_price_candidates(
        translate(sources.big_mac_documents, "pais", sources.aliases)
    )


def _select_cost_candidates(flat_documents: DataFrame) -> DataFrame:
    columns = (*ATTRIBUTE_COLUMNS, "poblacion", *CATEGORIES)
    return flat_documents.selectExpr(
        "pais AS nombre_pais", "doc_id", *(f"{name} AS {name}_doc" for name in columns)
    )


def _select_price_candidates(big_mac_documents: DataFrame) -> DataFrame:
    return with_big_mac_price(big_mac_documents).selectExpr(
        "pais AS nombre_pais", "precio_big_mac AS precio_doc"
    )


def join_countries_with_prices(sources: Sources) -> DataFrame:
    """Join the relational and Big Mac candidates, repeating each row per spelling (``pais``) that resolves to it.

    Applying aliases to this smaller side means the cost documents are shuffled only once. The result is
    materialized so that, if its measured size allows a broadcast, they are not shuffled by name at all.
    """
    aliases = sources.aliases.toDF("pais", "nombre_pais")
    names = sources.countries.selectExpr("nombre_pais AS pais").distinct()
    name_lookup = aliases.union(
        names.join(aliases, "pais", "left_anti").select("pais", "pais")
    )
    joined = skew_join(
        build_relational_candidates(sources), big_mac_side(sources), ["nombre_pais"]
    )
    return materialize(
        skew_join(
            joined.filter(all_not_null("tasa_rel", "precio_doc")),
            name_lookup,
            ["nombre_pais"],
        )
    )


def apply_priorities(candidates: DataFrame) -> DataFrame:
    """Add the record columns by coalescing the candidates from all three sources in priority order."""
    return candidates.withColumns(
        {name: F.coalesce(*columns) for name, columns in SOURCE_PRIORITIES.items()}
    )


def build_complete_records(sources: Sources, countries: DataFrame) -> DataFrame:
    """Join the cost documents to ``join_countries_with_prices`` output and keep the complete rows.

    All candidate columns are retained. Each of the three sources is the only provider of some
    required column, so inner joins drop no complete records.
    """
    costs = _select_cost_candidates(
        with_prices(sources.cost_documents)
    ).withColumnRenamed("nombre_pais", "pais")
    candidates = salted_join(
        costs,
        countries,
        "pais",
        "doc_id",
        sample=sample_for_planning(sources.cost_documents),
    )
    return apply_priorities(candidates).filter(all_not_null(*RECORD_COLUMNS))


def integrate(sources: Sources, *lineage_columns: str) -> DataFrame:
    """Return one complete record per combination of a country's source rows; duplicate keys fan out.

    ``lineage_columns`` are extra columns to prepend, such as ``id_pais``, ``doc_id`` or any candidate column.
    """
    return build_complete_records(sources, join_countries_with_prices(sources)).select(
        *lineage_columns, *RECORD_COLUMNS
    )


def build_candidate_records(sources: Sources) -> DataFrame:
    """Return the records before the completeness filter, including names missing from some sources."""
    candidate_dfs = [
        build_relational_candidates(sources),
        big_mac_side(sources),
        materialize(cost_side(sources)),
    ]
    return apply_priorities(outer_join(candidate_dfs, "nombre_pais")).select(
        *RECORD_COLUMNS
    )


def integrate_sources(spark: SparkSession, location: str) -> DataFrame:
    """Return the complete country records that a refresh would load, with unrounded prices."""
    return integrate(Sources.read(spark, location))


def integrate_translated_both(spark: SparkSession, location: str) -> DataFrame:
    """Integrate the sources, resolving aliases in the countries table as well as in the documents.

    This recovers countries listed under a foreign spelling, which the resolved document names would not match.
    """
    sources = Sources.read(spark, location)
    countries = translate(sources.countries, "nombre_pais", sources.aliases)
    return integrate(replace(sources, countries=countries), "id_pais")


def golden_country_record(spark: SparkSession, location: str) -> DataFrame:
    """Return exactly one record per country, complete or not, from the latest row of each source.

    Nulls are never filled from older rows, so a record reflects a single point in time per source.
    """
    sources = Sources.read(spark, location)

    def get_latest_documents(documents: DataFrame) -> DataFrame:
        """Return the latest document per country, selecting IDs first so that only their bodies are fetched."""
        latest_per_spelling = get_latest_rows(
            documents.select("pais", *RECENCY_ORDER), ["pais"], RECENCY_ORDER
        )
        latest_per_country = get_latest_rows(
            translate(latest_per_spelling, "pais", sources.aliases),
            ["pais"],
            RECENCY_ORDER,
        )
        return documents.drop("pais").join(
            latest_per_country.select("doc_id", "pais"), "doc_id"
        )

    latest_sources = replace(
        sources,
        ageing=get_latest_rows(sources.ageing, ["id_pais"], ["id_registro"]),
        cost_indicators=get_latest_rows(
            sources.cost_indicators, ["id_pais"], ["id_registro"]
        ),
    )
    candidates = (
        build_relational_candidates(latest_sources)
        .join(
            _select_cost_candidates(
                with_prices(get_latest_documents(sources.cost_documents))
            ),
            "nombre_pais",
            "left",
        )
        .join(
            _select_price_candidates(get_latest_documents(sources.big_mac_documents)),
            "nombre_pais",
            "left",
        )
    )
    return apply_priorities(candidates).select(
        "id_pais", *RECORD_COLUMNS, all_not_null(*RECORD_COLUMNS).alias("is_complete")
    )


def flatten_cost_documents(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each cost document's country alias and flatten its nested costs into four columns."""
    documents, aliases = read_tables(spark, location, COST_DOCUMENTS, ALIASES)
    translated = translate(
        with_prices(documents).withColumn("spelling", F.col("pais")),
        "pais",
        aliases,
        "doc_id",
    )
    return translated.selectExpr(
        "doc_id",
        "pais",
        "pais IS DISTINCT FROM spelling AS was_translated",
        *CATEGORIES,
    )


def left_enrich(spark: SparkSession, location: str) -> DataFrame:
    """Return every country with its indicators and their mean population."""
    return with_population(
        join_indicators(*read_tables(spark, location, *SOURCE_TABLES))
    ).select(
        "id_pais",
        "nombre_pais",
        "id_registro_env",
        "id_registro_costos",
        "poblacion_env",
        "poblacion_costos",
        "poblacion",
        "tasa_de_envejecimiento",
        "costo_promedio_comida",
        "costo_promedio_entretenimiento",
    )


def outer_integrate(spark: SparkSession, location: str) -> DataFrame:
    """Full outer join the countries and both collections on name, retaining the source row IDs."""
    countries, costs, prices, aliases = read_tables(
        spark, location, COUNTRIES, *COLLECTIONS, ALIASES
    )
    prices = with_big_mac_price(prices).selectExpr(
        "pais", "doc_id AS big_mac_doc_id", "precio_big_mac"
    )
    costs = costs.selectExpr(
        "pais",
        "doc_id AS cost_doc_id",
        *(f"{name} AS {name}_doc" for name in ATTRIBUTE_COLUMNS),
    )
    documents = translate(prices, "pais", aliases), translate(
        costs, "pais", aliases, "cost_doc_id"
    )
    merged = outer_join(
        [countries.withColumnRenamed("nombre_pais", "pais"), *documents], "pais"
    )
    attributes = [
        f"coalesce({name}, {name}_doc) AS {name}" for name in ATTRIBUTE_COLUMNS
    ]
    return merged.selectExpr(
        "pais",
        "id_pais",
        "cost_doc_id",
        "big_mac_doc_id",
        *attributes,
        "precio_big_mac",
    )
