"""Profile join keys before a refresh: overlap between sources, fan-out and skew."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.model import ALIASES, COLLECTIONS, COST_DOCUMENTS, COUNTRIES
from viatica.operators.columns import union_with_source, union_all
from viatica.operators.constraints import count_by_key
from viatica.operators.joins import translate
from viatica.plans.integrate import Sources
from viatica.sources.store import Store

# Distinct-count sketches keep 2^14 hashes, for a standard error under 1%.
_SKETCH_LG_CONFIG_K = 14


def join_fanout_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Return each country name's row counts in the five sources and its expected row count after joining.

    Multiplies counts instead of joining the rows, so it stays cheap even when a refresh is expensive.
    """
    sources = Sources.read(spark, location)
    countries = (
        sources.countries.selectExpr("id_pais", "nombre_pais AS pais")
        .join(count_by_key(sources.ageing, "id_pais", "n_ageing"), "id_pais", "left")
        .join(
            count_by_key(sources.cost_indicators, "id_pais", "n_cost_indicators"),
            "id_pais",
            "left",
        )
    )
    raw_name_counts = union_all(
        [
            count_by_key(sources.cost_documents, "pais", "n_cost_documents"),
            count_by_key(sources.big_mac_documents, "pais", "n_big_mac"),
        ]
    )
    count_columns = ("n_ageing", "n_cost_indicators", "n_cost_documents", "n_big_mac")
    return (
        union_all([countries, translate(raw_name_counts, "pais", sources.aliases)])
        .groupBy("pais")
        .agg(
            F.expr("count(id_pais) > 0 AS in_paises"),
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns),
        )
        .withColumn(
            "joined_rows",
            F.expr(" * ".join(f"greatest({name}, 1)" for name in count_columns)),
        )
    )


def approx_source_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct names per source, and each pair's union and intersection, with fixed-size theta sketches."""
    store = Store(spark, location)
    documents = union_with_source(
        {table: store.read(table).select("pais") for table in COLLECTIONS}, "source"
    )
    countries = union_with_source(
        {COUNTRIES: store.read(COUNTRIES).selectExpr("nombre_pais AS pais")}, "source"
    )
    names = union_all(
        [translate(documents.distinct(), "pais", store.read(ALIASES)), countries]
    )

    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketch_expr = f"theta_sketch_agg(xxhash64(pais), {_SKETCH_LG_CONFIG_K})"
    sources = sorted(table.name for table in (*COLLECTIONS, COUNTRIES))
    source_exprs = [
        f"{sketch_expr} FILTER (WHERE source = '{name}') AS {name}" for name in sources
    ]
    sketches = names.filter("pais IS NOT NULL").selectExpr(*source_exprs)
    pairs = [f"'{a}', '{b}', {a}, {b}" for a, b in combinations(sources, 2)]
    return (
        sketches.selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (source_a, source_b, a, b)"
        )
        .selectExpr(
            "source_a",
            "source_b",
            "theta_sketch_estimate(a) AS names_a",
            "theta_sketch_estimate(b) AS names_b",
            f"theta_sketch_estimate(theta_union(a, b, {_SKETCH_LG_CONFIG_K})) AS names_either",
            "theta_sketch_estimate(theta_intersection(a, b)) AS names_both",
        )
        .withColumn("names_both", F.least("names_both", "names_a", "names_b"))
    )


def approx_heavy_names(
    spark: SparkSession, location: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters, the raw country names in more than ``share`` of the cost documents, with a top-k sketch.

    The sketch is sized to keep the error under a quarter of ``share``. A threshold of three quarters
    of ``share`` therefore reports every name above ``share``, and none below half of it.
    """
    threshold = 0.75 * share
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    return (
        Store(spark, location)
        .read(COST_DOCUMENTS)
        .filter("pais IS NOT NULL")
        .selectExpr(
            f"approx_top_k(pais, {top_k}, {max_items_tracked}) AS frequent",
            "count(*) AS n_total",
        )
        .selectExpr("inline(frequent) AS (pais, estimated_documents)", "n_total")
        .filter(F.col("estimated_documents") >= threshold * F.col("n_total"))
    )
