"""Audit the alias dictionary. A single bad alias attributes one country's costs to another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.model import ALIASES, COLLECTIONS, COUNTRIES
from viatica.operators.chains import resolve_chains
from viatica.operators.columns import union_all
from viatica.operators.constraints import count_by_key
from viatica.operators.joins import skew_join
from viatica.sources.store import Store


def count_document_spellings(store: Store) -> DataFrame:
    """Count documents per raw ``pais`` value across both collections, as ``n_documents``."""
    return count_by_key(
        union_all(store.read(table).select("pais") for table in COLLECTIONS),
        "pais",
        "n_documents",
    )


def alias_dictionary_audit(spark: SparkSession, location: str) -> DataFrame:
    """Return each alias with its data quality flags and the number of documents it affects.

    An alias is suspect if it shares its target with another alias, targets an unknown country,
    remaps a valid country name, or targets a name that is itself remapped.
    """
    store = Store(spark, location)
    aliases = store.read(ALIASES)
    countries = store.read(COUNTRIES)
    name_occurrences = [
        aliases.selectExpr("nombre_destino AS name", "1 AS targeted"),
        aliases.filter("nombre_origen != nombre_destino").selectExpr(
            "nombre_origen AS name", "1 AS translated"
        ),
        countries.selectExpr("nombre_pais AS name", "1 AS listed"),
        count_document_spellings(store).withColumnRenamed("pais", "name"),
    ]
    stats_expr = F.struct(
        F.expr("count(targeted) AS n_entries"),
        F.expr("count(translated) > 0 AS changes"),
        F.expr("count(listed) > 0 AS is_country"),
        F.expr("sum(n_documents) AS n_documents"),
    )
    name_stats = union_all(name_occurrences).groupBy("name").agg(stats_expr)
    with_target = skew_join(
        aliases, name_stats.toDF("nombre_destino", "target"), ["nombre_destino"]
    )
    return with_target.join(
        name_stats.toDF("nombre_origen", "origin"), "nombre_origen"
    ).selectExpr(
        "nombre_origen",
        "nombre_destino",
        "target.n_entries AS n_same_target",
        "NOT target.is_country AS target_unknown",
        "origin.is_country AND origin.changes AS hides_country",
        "target.changes AS is_chained",
        "coalesce(origin.n_documents, 0) AS n_documents",
    )


def alias_chain_resolve(spark: SparkSession, location: str) -> DataFrame:
    """Resolve alias chains so that former names map to the current name in one lookup, and flag cycles."""
    chains = resolve_chains(Store(spark, location).read(ALIASES))
    return chains.selectExpr(
        "origin AS nombre_origen",
        "final AS final_name",
        "hops",
        "final IS NULL AS in_loop",
    )


def find_alias_components(aliases: DataFrame, countries: DataFrame) -> DataFrame:
    """Return ``nombre``, ``is_country`` and ``family``, the name's connected component in the alias graph.

    Each source name has one target, so all names in a component resolve to the same final name or cycle.
    """
    name_occurrences = [
        resolve_chains(aliases, name_loops=True).selectExpr(
            "origin AS nombre", "coalesce(final, loop) AS family"
        ),
        aliases.selectExpr("nombre_destino AS nombre"),
        countries.selectExpr("nombre_pais AS nombre", "true AS is_country"),
    ]
    by_name = union_all(name_occurrences).groupBy("nombre")
    return by_name.agg(
        F.expr("count(is_country) > 0 AS is_country"),
        F.expr("coalesce(max(family), nombre) AS family"),
    )


def alias_name_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Return each name with its alias cluster. Multiple countries in one cluster indicate an incorrect alias."""
    store = Store(spark, location)
    components = find_alias_components(store.read(ALIASES), store.read(COUNTRIES))
    cluster_stats = components.groupBy("family").agg(
        F.min("nombre").alias("cluster_name"),
        F.count("*").alias("n_names"),
        F.count_if("is_country").alias("n_countries"),
    )
    return skew_join(components, cluster_stats, ["family"]).select(
        "nombre", "cluster_name", "n_names", "n_countries"
    )
