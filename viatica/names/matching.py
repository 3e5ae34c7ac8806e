"""Normalized and fuzzy matching for document country names that fail the exact join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.functions.text import fold
from viatica.model import ALIASES, COUNTRIES
from viatica.names.dictionary import count_document_spellings
from viatica.operators.constraints import find_orphan_keys
from viatica.operators.joins import skew_join, translate
from viatica.operators.similarity import edit_distance_join
from viatica.scratch import materialize
from viatica.sources.store import Store


def find_unmatched_names(store: Store) -> DataFrame:
    """Return ``pais`` and ``n_documents`` for names that match no country after aliases are applied."""
    translated = translate(count_document_spellings(store), "pais", store.read(ALIASES))
    name_counts = translated.groupBy("pais").agg(
        F.sum("n_documents").alias("n_documents")
    )
    return find_orphan_keys(name_counts, "pais", store.read(COUNTRIES), "nombre_pais")


def folded_name_match(spark: SparkSession, location: str) -> DataFrame:
    """Look up unmatched names ignoring case, accents and spacing. Return the match count and lowest-ID country."""
    store = Store(spark, location)
    candidates = (
        store.read(COUNTRIES)
        .withColumn("folded", fold("nombre_pais"))
        .groupBy("folded")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(struct(id_pais, nombre_pais)) AS country"),
        )
    )
    matched = skew_join(
        find_unmatched_names(store).withColumn("folded", fold("pais")),
        candidates,
        ["folded"],
        "left",
    )
    return matched.selectExpr(
        "pais", "n_documents", "coalesce(n, 0) AS n_candidates", "country.*"
    )


def fuzzy_name_match(
    spark: SparkSession, location: str, max_distance: int = 2
) -> DataFrame:
    """Return each unmatched name's nearest country within ``max_distance`` edits, and how many tie for nearest."""
    store = Store(spark, location)
    unmatched_names = materialize(find_unmatched_names(store))
    countries = store.read(COUNTRIES).select("id_pais", "nombre_pais")
    best_matches = (
        edit_distance_join(
            unmatched_names.select("pais"),
            "pais",
            countries,
            "nombre_pais",
            max_distance,
        )
        .groupBy("pais", "distance")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(struct(id_pais, nombre_pais)) AS country"),
        )
        .groupBy("pais")
        .agg(F.expr("min(struct(distance, n, country)) AS best"))
    )
    return unmatched_names.join(best_matches, "pais", "left").selectExpr(
        "pais",
        "n_documents",
        "best.country.*",
        "best.distance",
        "coalesce(best.n, 0) AS n_nearest",
    )
