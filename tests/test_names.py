"""Tests for name matching and alias chain resolution against brute force and held-out aliases."""

import random
import re
import unicodedata
from collections import Counter

import pytest

from tests.support import assert_same_rows
from tests.writing import read_rows
from viatica.model import ALIASES, COST_DOCUMENTS, COUNTRIES
from viatica.names.dictionary import count_document_spellings
from viatica.names.matching import folded_name_match, fuzzy_name_match
from viatica.names.suggestions import (
    _rewrite_rule_evidence,
    learned_alias_suggestions,
    suggest_aliases,
)
from viatica.operators.chains import resolve_chains
from viatica.operators.similarity import edit_distance_join
from viatica.sources.store import Store


def bounded_levenshtein(a, b, limit=2):
    """Return the Levenshtein distance if it is at most `limit`, otherwise some value greater than `limit`."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b:
        return len(a + b)
    if limit == 0 or abs(len(a) - len(b)) > limit:
        return limit + 1
    return 1 + min(
        bounded_levenshtein(a[1:], b, limit - 1),
        bounded_levenshtein(a, b[1:], limit - 1),
        bounded_levenshtein(a[1:], b[1:], limit - 1),
    )


def unmatched_and_countries(tables_path):
    aliases = {
        row["nombre_origen"]: row["nombre_destino"]
        for row in read_rows(tables_path, "alias_paises")
    }
    countries = {
        row["nombre_pais"]: row["id_pais"] for row in read_rows(tables_path, "paises")
    }
    documents = read_rows(tables_path, "costos_turisticos") + read_rows(
        tables_path, "indice_big_mac"
    )
    name_counts = Counter(aliases.get(row["pais"], row["pais"]) for row in documents)
    return {
        name: n
        for name, n in name_counts.items()
        if name is not None and name not in countries
    }, countries


def test_normalized_matches_equal_brute_force(spark, any_tables):
    def normalize_name(text):
        unaccented = re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", text))
        return " ".join(word for word in unaccented.lower().split(" ") if word)

    unmatched, countries = unmatched_and_countries(any_tables)
    normalized_countries = [
        (normalize_name(country), country_id, country)
        for country, country_id in countries.items()
    ]
    expected = []
    for name, n_documents in unmatched.items():
        normalized_name = normalize_name(name)
        candidates = [
            (country_id, country)
            for text, country_id, country in normalized_countries
            if text == normalized_name
        ]
        expected.append(
            (name, n_documents, len(candidates), *min(candidates, default=(None, None)))
        )
    assert_same_rows(folded_name_match(spark, any_tables), expected)


def test_fuzzy_matches_equal_brute_force(spark, any_tables):
    unmatched, countries = unmatched_and_countries(any_tables)
    expected = []
    for name, n_documents in unmatched.items():
        candidates = [
            (distance, country_id, country)
            for country, country_id in countries.items()
            if (distance := bounded_levenshtein(name, country)) <= 2
        ]
        distance, country_id, country = min(candidates, default=(None, None, None))
        expected.append(
            (
                name,
                n_documents,
                country_id,
                country,
                distance,
                sum(candidate[0] == distance for candidate in candidates),
            )
        )
    assert_same_rows(fuzzy_name_match(spark, any_tables), expected)


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    rng = random.Random(limit)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_strings = [
        "".join(rng.choices("ab😀 ", k=size)) for size in (0, 1, 2, 3, 5, 8, 13, 21, 34)
    ]
    left, right = (
        {apply_random_edits(base) for base in base_strings for _ in range(25)}
        for _ in range(2)
    )
    dfs = [
        spark.createDataFrame([(text,) for text in texts], [name])
        for texts, name in ((left, "a"), (right, "b"))
    ]
    expected = [
        (a, b, distance)
        for a in left
        for b in right
        if (distance := bounded_levenshtein(a, b, limit)) <= limit
    ]
    assert_same_rows(edit_distance_join(dfs[0], "a", dfs[1], "b", limit), expected)


@pytest.mark.parametrize(
    "links",
    [
        pytest.param({n: n + 1 for n in range(300)}, id="a long chain"),
        pytest.param(
            {**{n: n + 1 for n in range(99)}, 99: 84},
            id="a long rising tail into a loop of sixteen",
        ),
        pytest.param(
            {**{n: n - 1 for n in range(1, 70)}, 0: 36},
            id="a falling tail into a long loop",
        ),
        pytest.param(
            {n: random.Random(n).randrange(205) for n in range(200)}, id="random"
        ),
    ],
)
def test_resolve_chains_matches_sequential_traversal(spark, links):
    expected = []
    for origin in links:
        path = [origin]
        while (next_node := links.get(path[-1], path[-1])) not in path:
            path.append(next_node)
        cycle = path[path.index(next_node) :]
        expected.append(
            (origin, path[-1], len(path) - 1, None)
            if len(cycle) == 1
            else (origin, None, None, min(cycle))
        )
    assert_same_rows(
        resolve_chains(spark.createDataFrame(list(links.items())), name_loops=True),
        expected,
    )


def test_resolve_chains_rejects_nodes_with_multiple_targets(spark):
    with pytest.raises(ValueError):
        resolve_chains(
            spark.createDataFrame([(1, 2), (1, 3), (2, 1), (3, 1), (3, 4), (5, 4)])
        )


def test_suggestions_recover_held_out_aliases(spark, sample_tables):
    store = Store(spark, sample_tables)
    spellings_df = count_document_spellings(store)
    countries_df = store.read(COUNTRIES)
    aliases_df = store.read(ALIASES)
    country_names = {row.nombre_pais for row in countries_df.collect()}
    document_names = {row.pais for row in spellings_df.collect()}
    # Some aliases map to the wrong country, so exclude those that share a target from the ground truth.
    alias_rows = aliases_df.collect()
    single_alias_targets = {
        target
        for target, n in Counter(target for _, target in alias_rows).items()
        if n == 1
    }
    eligible_aliases = sorted(
        row
        for row in alias_rows
        if row[0] in document_names - country_names
        and row[1] in country_names & single_alias_targets
    )
    held_out = dict(eligible_aliases[::4])

    train_aliases_df = aliases_df.filter(~aliases_df.nombre_origen.isin(*held_out))
    suggestions = suggest_aliases(
        spellings_df, store.read(COST_DOCUMENTS), countries_df, train_aliases_df
    ).collect()
    suggested_targets = {row.nombre_origen: row.nombre_destino for row in suggestions}
    correct_count = sum(
        suggested_targets.get(origin) == target for origin, target in held_out.items()
    )
    assert (
        len(suggested_targets) == len(suggestions)
        and set(suggested_targets.values()) <= country_names
    )
    assert not {"", "desconocido"} & suggested_targets.keys()
    assert len(held_out) > 50
    assert correct_count >= 0.9 * len(held_out)
    assert correct_count >= 0.97 * len(held_out.keys() & suggested_targets.keys())


def test_suggestions_resolve_chains_and_skip_matched_names(
    spark, awkward_tables, empty_tables
):
    suggestions = {
        row.nombre_origen: row
        for row in learned_alias_suggestions(spark, awkward_tables).collect()
    }
    assert (
        suggestions["Older"].nombre_destino,
        suggestions["Older"].current_target,
    ) == ("Zeta", "Old")
    assert not {"Alfa", "Belta", "Old"} & suggestions.keys()
    assert learned_alias_suggestions(spark, empty_tables).isEmpty()


def test_rare_rewrite_rule_is_learned_from_a_large_alias_table(spark):
    common_stems_df = spark.range(20_000).selectExpr(
        "translate(format_string('C%05d', id), '0123456789', 'bcdfghjklm') AS stem"
    )
    rare_aliases_df = spark.createDataFrame(
        [("Norburg", "Norburgo"), ("Surburg", "Surburgo")], ALIASES.schema
    )
    aliases_df = rare_aliases_df.union(
        common_stems_df.selectExpr("stem || 'y'", "stem || 'ia'")
    )
    countries_df = spark.sql("SELECT 'Oesteburgo' AS country")
    evidence_df = _rewrite_rule_evidence(
        spark.sql("SELECT 'Oesteburg' AS pais"), countries_df, aliases_df
    )
    assert_same_rows(
        evidence_df.select("pais", "country"), [("Oesteburg", "Oesteburgo")]
    )
