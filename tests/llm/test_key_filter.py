from collections import Counter

import pytest

from viatica.llm import frames
from viatica.llm.key_filter import split_by_keys
from viatica.scratch import materialize


def ids_of(rows):
    return rows.toArrow()["id"].to_pylist()


@pytest.mark.parametrize(
    "max_bytes, most_passing", [(2**20, 10_500), (8192, 12_500), (4096, 50_000)]
)
def test_split_has_no_false_negatives_and_preserves_all_rows(
    spark, max_bytes, most_passing
):
    splits = split_by_keys(
        spark.range(50_000), spark.range(0, 50_000, 5), ["id"], max_bytes
    )
    candidate_ids, unmatched_ids = map(ids_of, splits)
    assert sorted(candidate_ids + unmatched_ids) == list(range(50_000))
    assert set(candidate_ids) >= set(range(0, 50_000, 5))
    assert len(candidate_ids) <= most_passing


def test_filter_built_from_empty_table_matches_no_rows(spark):
    assert [
        split_df.count()
        for split_df in split_by_keys(spark.range(100), spark.range(0), ["id"])
    ] == [0, 100]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_limit_matches_regular_join(
    spark, many_partitions, monkeypatch, how
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    texts_df = spark.range(600).selectExpr(
        "if(id % 7 = 0, NULL, id % 200) AS key", "string(id % 300) AS text"
    )
    lookup_df = materialize(
        spark.range(90).selectExpr("nullif(3 * (id % 80), 6) AS key", "id AS value")
    )
    result_df = frames.lookup_join(texts_df, lookup_df, ["key"], how)
    assert Counter(result_df.collect()) == Counter(
        texts_df.join(lookup_df, ["key"], how).collect()
    )
