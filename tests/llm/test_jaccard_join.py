import random
import string
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_components,
    generate_text,
    words,
)
from tests.support import assert_same_rows
from viatica.llm import jaccard_join
from viatica.llm.jaccard_join import (
    Similarity,
    deduplicate_by_similarity,
    near_duplicate_groups,
    similar_pairs,
)
from viatica.llm.queries import text_groups

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width=5):
    tokens = words((text or "").translate(LOWER))
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def brute_force_links(shingle_sets, threshold_percent=80):
    inverted_index = defaultdict(list)
    for doc_id, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: overlap / union_sizes[pair]
        for pair, overlap in overlaps.items()
        if 100 * overlap >= threshold_percent * union_sizes[pair]
    }


def brute_force_groups(texts, similarity=Similarity()):
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    component_ids = brute_force_components(
        len(shingle_sets), brute_force_links(shingle_sets, similarity.percent)
    )
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            component_ids,
            canonical_ids,
        )
    )


@pytest.fixture(scope="module")
def texts():
    """Build groups of varied sizes around the threshold, a sliding-window chain, and texts that share a passage."""
    rng = random.Random(1)
    corpus = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two words", "ONE"]
    for n_words, n_copies in [
        (8, 4),
        (12, 6),
        (30, 12),
        (60, 3),
        (100, 240),
        (400, 20),
        (20_000, 2),
    ]:
        original = generate_text(rng, n_words)
        corpus += [
            apply_random_edits(rng, original, rng.randrange(n_words // 20 + 2))
            for _ in range(n_copies)
        ]
    chain_tokens = words(generate_text(rng, 400))
    corpus += [
        " ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 9)
    ]
    passage = generate_text(rng, 90)
    corpus += [f"{generate_text(rng, rng.randrange(60))} {passage}" for _ in range(60)]
    corpus += [generate_text(rng, rng.randrange(1, 200)) for _ in range(60)]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(2, 55)])
def test_groups_match_brute_force_with_tiled_posting_lists(
    spark, texts, similarity, many_partitions, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_TILE", 7)
    assert_same_rows(
        near_duplicate_groups(documents(spark, texts), similarity),
        brute_force_groups(texts, similarity),
    )


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(1, 30)])
def test_pairs_match_brute_force(spark, texts, similarity):
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    deduplicated_sets = [
        shingle_set if shingle_sets.index(shingle_set) == doc_id else ()
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    expected = [
        (*pair, jaccard)
        for pair, jaccard in brute_force_links(
            deduplicated_sets, similarity.percent
        ).items()
    ]
    assert len(expected) > 1000
    assert_same_rows(similar_pairs(documents(spark, texts), similarity), expected)


def test_pairs_match_at_threshold_but_not_just_below(spark):
    corpus = []
    for size in range(5, 205, 5):
        for name, overlap in (("at", size * 4 // 5), ("below", size * 4 // 5 - 1)):
            tokens = [f"{name}{size}_{position}" for position in range(size + 4)]
            corpus += [" ".join(tokens), " ".join(tokens[: overlap + 4])]
    groups_df = near_duplicate_groups(documents(spark, corpus)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups_df,
        [(doc_id, doc_id - (doc_id % 4 == 1)) for doc_id in range(len(corpus))],
    )


def test_short_fragments_of_text_with_many_near_duplicates_still_match(spark):
    rng = random.Random(4)
    original = words(generate_text(rng, 200))
    # Synthetic data: the near duplicates inflate some of the fragments' posting lists, so many matches look cheapest.
    corpus = [apply_random_edits(rng, " ".join(original), 2) for _ in range(200)]
    for start in range(len(original) - 12):
        n_words = rng.randrange(8, 12)
        corpus += [
            " ".join(original[start : start + length])
            for length in (n_words, n_words + 1)
        ]
    assert_same_rows(
        near_duplicate_groups(documents(spark, corpus)), brute_force_groups(corpus)
    )


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    rng = random.Random(2)
    comparison_counts = []
    original_verify = jaccard_join._verified
    original = words(generate_text(rng, 150))
    # The original is excluded and every edit changes five shingles, so no document is an obvious cluster center.
    edit_positions = [rng.randrange(4, 146) for _ in range(1500)]
    corpus = [
        " ".join([*original[:position], f"edit{i}", *original[position + 1 :]])
        for i, position in enumerate(edit_positions)
    ]

    def count_and_verify(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    assert near_duplicate_groups(documents(spark, corpus)).filter(
        "component_id = 0"
    ).count() == len(corpus)
    assert sum(comparison_counts) < 3 * len(corpus)


def test_null_and_duplicate_ids(spark):
    rng = random.Random(3)
    a, b, c = (generate_text(rng, 50) for _ in range(3))
    a_upper = a.upper().replace("É", "é")
    docs_df = documents(
        spark,
        [a, a, a_upper, b, b, c, c, "", None],
        [5, 5, None, 5, 4, None, None, 7, 8],
    )
    expected_groups = [
        (5, 5),
        (5, 5),
        (None, 5),
        (5, 4),
        (4, 4),
        (None, None),
        (None, None),
        (7, 7),
        (8, 8),
    ]
    assert_same_rows(
        near_duplicate_groups(docs_df).select("doc_id", "component_id"), expected_groups
    )
    deduplicated_df = deduplicate_by_similarity(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, a), (4, b), (None, c), (7, ""), (8, None)],
    )


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_groups_match_brute_force_on_sample_data(spark, sample_tables, sample_texts):
    assert_same_rows(
        text_groups(spark, sample_tables), brute_force_groups(sample_texts)
    )
