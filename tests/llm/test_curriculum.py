import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns, words
from tests.support import assert_same_rows
from viatica.llm.curriculum import mix_documents, plan_curriculum
from viatica.llm.queries import source_mix, source_schedules


def make_corpus_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, source string, text string")
    )


def make_schedules_df(spark, weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def brute_force_targets(sizes):
    uncapped_weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    targets, remaining_budget = {}, sum(sizes.values())
    while True:
        allocations = {
            source: Fraction(remaining_budget * weight, sum(uncapped_weights.values()))
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source
            for source in uncapped_weights
            if allocations[source] > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return targets | allocations
        for source in sources_over_cap:
            targets[source] = 3 * sizes[source]
            remaining_budget -= targets[source]
            del uncapped_weights[source]


def assert_meets_targets(plan_df):
    rows = plan_df.collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = brute_force_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
        assert all(0 < position < 1 for position in row.positions)
    for source, target in targets.items():
        assert (
            abs(sampled_words[source] - target)
            <= (max(row.size for row in rows if row.source == source) + 1) / 2
        )
    return sum(
        abs(sampled_words[source] - target) for source, target in targets.items()
    ) / sum(sizes.values())


def test_plan_meets_targets_with_capped_edge_case_and_skewed_sources(
    spark, many_partitions
):
    rng = random.Random(0)
    sources = (
        ["hot"] * 1000
        + ["B"] * 3
        + ["\uffff"] * 90
        + ["😀"] * 30
        + [None] * 50
        + [""] * 200
    )
    rows = [
        (doc_id, source, "w " * rng.randrange(40))
        for doc_id, source in enumerate(sources)
    ]
    rows += (
        [(None, "odd", text) for text in EDGE_CASE_TEXTS]
        + [(7, "void", None), (8, "long", "w " * 5000)]
        + rows[:5] * 20
    )
    docs_df = make_corpus_df(spark, rows)
    plan_df = plan_curriculum(docs_df, source_schedules(docs_df))
    expected_sizes = [
        (doc_id, source, len(words(text))) for doc_id, source, text in rows
    ]
    assert_same_rows(plan_df.select("doc_id", "source", "size"), expected_sizes)
    assert_meets_targets(plan_df)
    assert_same_rows(
        plan_df, plan_curriculum(docs_df.repartition(3), source_schedules(docs_df))
    )


def test_cumulative_words_per_source_follow_schedule(spark):
    weights = {"rising": [0.0, 4.0], "steady": [1.0], "paused": [3.0, 0.0, 0.0, 3.0]}
    rows = [
        (doc_id, source, "w " * 10)
        for doc_id, source in enumerate([*weights, "unscheduled"] * 300)
    ]
    plan_rows = plan_curriculum(
        make_corpus_df(spark, rows),
        make_schedules_df(spark, weights),
        total_words=16_000,
    ).collect()
    progress = np.linspace(0, 1, 601)
    for source, knots in {**weights, "unscheduled": [0.0]}.items():
        rates = np.interp(progress, np.linspace(0, 1, len(knots)), knots)
        expected_words = (
            16_000 / 4 * np.concatenate([[0], np.cumsum(rates[1:] + rates[:-1]) / 1200])
        )
        positions = np.sort(
            [
                position
                for row in plan_rows
                if row.source == source
                for position in row.positions
            ]
        )
        assert (
            np.abs(10 * positions.searchsorted(progress) - expected_words).max()
            <= 5.001
        )


def test_source_mix_assigns_global_training_order_to_all_copies(
    spark, many_partitions, tmp_path
):
    sources = ["a"] * 10 + ["b"] * 60 + [None] * 130
    rows = [
        (doc_id, source, "w " * (doc_id % 7)) for doc_id, source in enumerate(sources)
    ]
    rows += [rows[3], (None, "a", "w w")] * 2
    make_corpus_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    plan_df = source_mix(spark, str(tmp_path))
    assert_same_rows(plan_df.select("doc_id", "source"), [row[:2] for row in rows])
    assert_meets_targets(plan_df)
    plan_rows = plan_df.collect()
    assert {len(row.turns) for row in plan_rows} == {0, 1, 2, 3}
    ranks, positions = zip(
        *sorted(
            pair
            for row in plan_rows
            for pair in zip(row.turns, row.positions, strict=True)
        )
    )
    assert list(ranks) == list(range(len(ranks)))
    assert list(positions) == sorted(positions)


def test_mix_documents_sorts_by_position_and_preserves_row_contents(spark):
    rows = [(doc_id, "late", f"text {doc_id}") for doc_id in range(40)] + [
        (None, "early", "same text")
    ] * 10
    docs_df = make_corpus_df(spark, [*rows, (99, "late", None)])
    schedules_df = make_schedules_df(
        spark, {"early": [1.0, 0.0, 0.0], "late": [0.0, 0.0, 1.0]}
    )
    mixed_df = mix_documents(docs_df, schedules_df, total_words=80)
    assert mixed_df.columns == docs_df.columns
    mixed_rows = mixed_df.collect()
    assert [row.source for row in mixed_rows] == ["early"] * 20 + ["late"] * 20
    assert set(mixed_rows) <= set(docs_df.collect()) and len(set(mixed_rows)) == 21


def test_empty_input_and_invalid_schedule(spark):
    empty_df = make_corpus_df(spark, [])
    assert plan_curriculum(empty_df, source_schedules(empty_df)).isEmpty()
    with pytest.raises(ValueError):
        plan_curriculum(
            make_corpus_df(spark, [(1, "a", "w")]),
            make_schedules_df(spark, {"a": [1.0, -1.0]}),
        )


def test_source_mix_meets_targets_on_sample_data(spark, sample_tables, sample_texts):
    plan_df = source_mix(spark, sample_tables)
    assert_same_rows(
        plan_df.select("doc_id", "size"),
        enumerate(len(words(text)) for text in sample_texts),
    )
    assert assert_meets_targets(plan_df) < 0.01
