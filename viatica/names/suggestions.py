"""Suggest aliases for foreign and former country names that edit distance cannot match.

Four types of evidence (the ``clue`` column) can each link a spelling to one country:

- capital, poblacion: its documents contain a value that is unique to one country;
- rewrite: rules learned from existing aliases, such as 'Republic of *' to 'República de *' and the
  suffix '-y' to '-ia', transform it into a country name;
- family: existing aliases transitively connect it to exactly one country.

Existing aliases are the training data: the odds for each evidence type come from how often it agrees
with them, and the odds of evidence for the same country are multiplied. The last two types are
derived from those same aliases, so their odds are optimistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.model import ALIASES, COST_DOCUMENTS, COUNTRIES
from viatica.names.dictionary import count_document_spellings, find_alias_components
from viatica.operators.columns import union_all
from viatica.operators.joins import attach_summary, skew_join
from viatica.scratch import materialize
from viatica.session import run_concurrently
from viatica.sizing import repartition_small_input
from viatica.sources.store import Store

# Match two names sharing a capitalized word stem. Each splits into leading text, stem, suffix and trailing text.
_MIN_STEM_LENGTH = 4
_SHARED_STEM_PATTERN = rf"\A(.*?)(?<!\pL)(\p{{Lu}}\pL{{{_MIN_STEM_LENGTH - 1},}})(\pL*+)(.*)\n(.*?)\2(\pL*+)(.*)\z"
_CAPTURE_GROUPS = {
    "before": 1,
    "ending": 3,
    "after": 4,
    "new_before": 5,
    "new_ending": 6,
    "new_after": 7,
}


def suggest_aliases(
    spellings: DataFrame,
    cost_documents: DataFrame,
    countries: DataFrame,
    aliases: DataFrame,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Suggest an alias for each unmatched name in ``spellings`` (see ``count_document_spellings``).

    ``current_target`` is set when the suggestion would replace an existing alias. Spellings with no
    suggestion reaching ``min_confidence`` are omitted; many do not refer to any known country.
    """
    known_countries = countries.selectExpr("nombre_pais AS country", "id_pais")
    spellings = materialize(_split_spellings_by_match(spellings, countries, aliases))
    evidence_dfs = run_concurrently(
        spellings.sparkSession,
        lambda: materialize(_value_match_evidence(cost_documents, countries)),
        lambda: materialize(
            _rewrite_rule_evidence(spellings, known_countries, aliases)
        ),
        lambda: materialize(_alias_component_evidence(countries, aliases)),
    )
    evidence = union_all(evidence_dfs).join(spellings, "pais")
    n_correct, n_incorrect = (
        F.expr(f"count_if(is_matched AND country {op} reached)") for op in ("=", "!=")
    )
    odds = evidence.groupBy("clue").agg(
        ((n_correct + 1) / (n_incorrect + 1)).alias("odds")
    )
    # From here on, each spelling has at most one row per evidence type.
    group_columns = ["pais", "current_target", "n_documents"]
    suggestions = (
        attach_summary(evidence.filter("is_matched IS NULL"), odds, ["clue"])
        .groupBy(*group_columns, "country")
        .agg(
            F.expr("exp(sum(ln(odds))) AS odds"),
            F.expr("array_join(sort_array(collect_list(clue)), ',') AS clues"),
        )
        .groupBy(*group_columns)
        .agg(
            F.expr("max(struct(odds, country, clues)) AS best"),
            F.expr("max(odds) / (1 + sum(odds)) AS confidence"),
        )
        .filter(F.col("confidence") >= min_confidence)
        .select("*", "best.*")
    )
    return skew_join(suggestions, known_countries, ["country"]).selectExpr(
        "pais AS nombre_origen",
        "country AS nombre_destino",
        "id_pais",
        "current_target",
        "n_documents",
        "clues",
        "confidence",
    )


def learned_alias_suggestions(spark: SparkSession, location: str) -> DataFrame:
    """Suggest new and corrected aliases for unmatched country names in the stored documents."""
    store = Store(spark, location)
    return suggest_aliases(
        count_document_spellings(store),
        store.read(COST_DOCUMENTS),
        store.read(COUNTRIES),
        store.read(ALIASES),
    )


def _split_spellings_by_match(
    spellings: DataFrame, countries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return unmatched spellings and, as training examples, those that an alias maps to a country (``reached``)."""
    with_target = spellings.join(aliases.toDF("pais", "current_target"), "pais", "left")
    translated = with_target.withColumn("reached", F.coalesce("current_target", "pais"))
    country_names = countries.selectExpr("nombre_pais AS reached", "true AS is_matched")
    return skew_join(translated, country_names, ["reached"], "left").filter(
        "is_matched IS NULL OR reached != pais"
    )


def _filter_unambiguous_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep keys that map to exactly one ``country``, since a shared key cannot identify a country."""
    country_bounds = df.groupBy(*key_columns).agg(
        F.min("country").alias("country"), F.max("country").alias("other")
    )
    return country_bounds.filter("country = other").drop("other")


def _majority_vote(votes: DataFrame) -> DataFrame:
    """Select the country with more than half of the ``support`` for each spelling and evidence type.

    Placeholders such as 'unknown' are used for many countries, so they have no majority and are dropped.
    """
    vote_totals = votes.groupBy("pais", "clue", "country").agg(
        F.sum("support").alias("support")
    )
    majority_country = F.expr(
        "if(2 * max(support) > sum(support), max_by(country, support), NULL) AS country"
    )
    return (
        vote_totals.groupBy("pais", "clue")
        .agg(majority_country)
        .filter("country IS NOT NULL")
    )


def _value_match_evidence(cost_documents: DataFrame, countries: DataFrame) -> DataFrame:
    """Match spellings to countries by capital and population.

    Only documents with a canonical country name contribute reference values, so an alias cannot validate itself.
    """
    value_counts = materialize(
        cost_documents.selectExpr("pais", "capital", "string(poblacion) AS poblacion")
        .unpivot(["pais"], ["capital", "poblacion"], "clue", "value")
        .filter("pais IS NOT NULL AND value != ''")
        .groupBy("pais", "clue", "value")
        .agg(F.count("*").alias("support"))
    )
    capitals = countries.selectExpr(
        "nombre_pais AS country", "'capital' AS clue", "capital AS value"
    )
    reference_values = skew_join(
        value_counts.withColumnRenamed("pais", "country"),
        capitals.select("country"),
        ["country"],
        "left_semi",
    )
    return _majority_vote(
        skew_join(
            value_counts,
            _filter_unambiguous_keys(
                union_all([reference_values, capitals]), "clue", "value"
            ),
            ["clue", "value"],
        )
    )


def _rewrite_rule_evidence(
    spellings: DataFrame, known_countries: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Match spellings to countries using rewrite rules learned from existing aliases.

    Rules for suffixes and surrounding words are learned separately, so they generalize to unseen combinations.
    Aliases are read in both directions because some countries are listed under their foreign name.
    """
    bidirectional_pairs = r"explode(array(nombre_origen || '\n' || nombre_destino, nombre_destino || '\n' || nombre_origen))"
    without_stem = F.regexp_replace(
        "pair",
        _SHARED_STEM_PATTERN,
        "\n".join(f"${group}" for group in _CAPTURE_GROUPS.values()),
    )
    examples = materialize(
        repartition_small_input(aliases)
        .select(F.expr(bidirectional_pairs).alias("pair"))
        .select(F.explode(F.array(F.split(without_stem, "\n"))).alias("parts"))
        .filter(F.size("parts") == len(_CAPTURE_GROUPS))
        .groupBy(
            *(
                F.get("parts", index).alias(name)
                for index, name in enumerate(_CAPTURE_GROUPS)
            )
        )
        .count()
    )

    def learn_rules(support_column: str, *parts: str) -> DataFrame:
        rule_counts = examples.groupBy(*parts, *(f"new_{part}" for part in parts)).agg(
            F.sum("count").alias(support_column)
        )
        # Require a minimum support of two to exclude one-off rewrites.
        return rule_counts.filter(F.col(support_column) > 1)

    words = (
        spellings.selectExpr("pais", "explode(sequence(0, length(pais))) AS start")
        .selectExpr(
            "pais", "left(pais, start) AS before", "substr(pais, start + 1) AS rest"
        )
        .selectExpr("*", r"regexp_extract(rest, r'\A\p{Lu}\pL*', 0) AS word")
        .filter(f"length(word) >= {_MIN_STEM_LENGTH}")
        .selectExpr("pais", "before", "word", "substr(rest, length(word) + 1) AS after")
    )
    stems = (
        attach_summary(
            words, learn_rules("n_frames", "before", "after"), ["before", "after"]
        )
        .selectExpr("*", f"explode(sequence({_MIN_STEM_LENGTH}, length(word))) AS size")
        .selectExpr("*", "left(word, size) AS stem", "substr(word, size + 1) AS ending")
    )
    rewritten = attach_summary(
        stems, learn_rules("n_endings", "ending"), ["ending"]
    ).selectExpr(
        "pais",
        "'rewrite' AS clue",
        "new_before || stem || new_ending || new_after AS country",
        "double(n_frames) * n_endings AS support",
    )
    return _majority_vote(rewritten.join(known_countries, "country", "left_semi"))


def _alias_component_evidence(countries: DataFrame, aliases: DataFrame) -> DataFrame:
    components = find_alias_components(aliases, countries)
    component_countries = _filter_unambiguous_keys(
        components.filter("is_country").withColumnRenamed("nombre", "country"), "family"
    )
    return skew_join(components, component_countries, ["family"]).selectExpr(
        "nombre AS pais", "'family' AS clue", "country"
    )
