"""Audit the rows that integration silently drops and the conflicts that source priorities hide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.functions.missing import null_column_names
from viatica.model import (
    ALIASES,
    ATTRIBUTE_COLUMNS,
    COST_DOCUMENTS,
    COUNTRIES,
    RECORD_COLUMNS,
    RECORD_FIELDS,
    SOURCE_TABLES,
)
from viatica.operators.columns import summarize, union_all
from viatica.operators.joins import skew_join, translate
from viatica.plans.integrate import (
    SOURCE_PRIORITIES,
    Sources,
    build_candidate_records,
    integrate,
)
from viatica.sources.store import Store, read_tables
from viatica.tables import Table, fields

DROPPED_RECORDS = Table(
    "dropped_records", (*RECORD_FIELDS, *fields(missing_columns="string"))
)
KEPT_NAMES = Table("kept_names", fields(nombre_pais="string", missing_columns="string"))


def completeness_drop_audit(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the records that are dropped as incomplete, and count rows and names per set of missing columns.

    An empty ``missing_columns`` value represents the complete records, which are kept.
    """
    candidates = build_candidate_records(Sources.read(spark, location)).withColumn(
        "missing_columns", null_column_names(*RECORD_COLUMNS)
    )
    store = Store(spark, output)
    store.commit(
        store.stage_split(
            candidates, "missing_columns != ''", DROPPED_RECORDS, KEPT_NAMES
        )
    )
    return (
        union_all([store.read(DROPPED_RECORDS), store.read(KEPT_NAMES)])
        .groupBy("missing_columns")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("nombre_pais").alias("n_names"),
        )
    )


def fallback_lineage(spark: SparkSession, location: str) -> DataFrame:
    """For each column with two sources, count how often each supplied the value and how often they conflicted."""
    dual_source_columns = {
        column: candidates
        for column, candidates in SOURCE_PRIORITIES.items()
        if len(candidates) == 2
    }
    records = integrate(
        Sources.read(spark, location),
        *(name for candidates in dual_source_columns.values() for name in candidates),
    )
    counts = {
        column: {
            "n_first_choice": F.expr(f"count({primary})"),
            "n_fallback": F.expr(f"count_if({primary} IS NULL)"),
            "n_overridden": F.expr(f"count_if({primary} != {fallback})"),
        }
        for column, (primary, fallback) in dual_source_columns.items()
    }
    return summarize(records, "column_name", counts)


def attribute_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Return conflicting capitals, continents and regions per country name, with their sources and a majority flag."""
    countries, documents, aliases = read_tables(
        spark, location, COUNTRIES, COST_DOCUMENTS, ALIASES
    )
    document_attributes = documents.groupBy("pais", *ATTRIBUTE_COLUMNS).agg(
        F.count("*").alias("n")
    )
    country_attributes = countries.selectExpr(
        "nombre_pais AS pais", *ATTRIBUTE_COLUMNS, "0L AS n"
    )
    group_keys = ["pais", "attribute"]
    value_counts = (
        union_all([translate(document_attributes, "pais", aliases), country_attributes])
        .unpivot(["pais", "n"], list(ATTRIBUTE_COLUMNS), "attribute", "attribute_value")
        .filter("pais IS NOT NULL AND attribute_value IS NOT NULL")
        .groupBy(*group_keys, "attribute_value")
        .agg(F.expr("sum(n) AS n_documents"), F.expr("any(n = 0) AS in_paises"))
    )
    conflicts = (
        value_counts.groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr("min(struct(-n_documents, attribute_value, in_paises)) AS majority"),
        )
        .filter("n_values > 1")
    )
    return skew_join(value_counts, conflicts, group_keys).selectExpr(
        *value_counts.columns,
        "attribute_value = majority.attribute_value AS is_majority",
    )


def population_disagreements(spark: SparkSession, location: str) -> DataFrame:
    """Return the countries with conflicting population values in the sources, with the relative spread."""
    countries, ageing, indicators, documents, aliases = read_tables(
        spark, location, *SOURCE_TABLES, COST_DOCUMENTS, ALIASES
    )
    names = countries.select("id_pais", "nombre_pais")

    def summarize_population(df: DataFrame, key: str, source_index: int) -> DataFrame:
        grouped = df.filter("poblacion IS NOT NULL").groupBy(key)
        agg_exprs = (
            "count(*) AS n",
            "min(poblacion) AS low",
            "max(poblacion) AS high",
            f"{1 << source_index} AS source",
        )
        return grouped.agg(*map(F.expr, agg_exprs))

    stats_by_name = translate(
        summarize_population(documents, "pais", 0), "pais", aliases
    ).withColumnRenamed("pais", "nombre_pais")
    stats_by_id = [
        stats_by_name.join(names, "nombre_pais"),
        summarize_population(ageing, "id_pais", 1),
        summarize_population(indicators, "id_pais", 2),
    ]
    country_stats = (
        union_all(stats_by_id)
        .groupBy("id_pais")
        .agg(
            F.expr("sum(n) AS n_values"),
            F.expr("bigint(bit_count(bit_or(source))) AS n_sources"),
            F.expr("cast(min(low) AS decimal(38,6)) AS lowest"),
            F.expr("cast(max(high) AS decimal(38,6)) AS highest"),
        )
    )
    spread = F.expr("if(highest > 0, double(highest - lowest) / double(highest), NULL)")
    return names.join(country_stats.filter("lowest < highest"), "id_pais").withColumn(
        "spread", spread
    )
