"""Compare row numbering, temporal and selection operators with plain Python, using groups that span several ranges."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from tests.support import assert_same_rows
from viatica.operators.ordering import (
    assign_serial_keys,
    assign_ranges,
    add_row_numbers,
)
from viatica.operators.selection import (
    get_latest_rows,
    stratified_sample,
    get_top_k_rows,
)
from viatica.operators.temporal import (
    asof_join,
    time_range_join,
    build_validity_periods,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

EVENTS_SCHEMA = "key string, time timestamp_ntz, id int, state string"


def generate_skewed_events(seed, count, nulls=True):
    """Generate events where about half share one hot key and many timestamps are tied."""
    rng = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", "z"] + [None] * nulls
    times = [datetime(2024, 1, 1) + timedelta(hours=12 * n) for n in range(12)] + [
        None
    ] * nulls
    return [
        (rng.choice(keys), rng.choice(times), n, rng.choice(["x", "x", "x", "y", None]))
        for n in range(count)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_for_any_partitioning(spark, partitions):
    values = [random.Random(n).randrange(50) for n in range(500)]
    df = spark.createDataFrame([(value,) for value in values], "value int").repartition(
        partitions
    )
    assert_same_rows(
        add_row_numbers(df, ["value"], "n"), list(enumerate(sorted(values), 1))
    )


def test_strings_are_numbered_in_code_point_order(spark):
    names = ["Malta", "Malí", "Mozambique", "México", "～", "😀"]
    df = spark.createDataFrame([(name,) for name in reversed(names)], "name string")
    assert_same_rows(add_row_numbers(df, ["name"], "n"), list(enumerate(names, 1)))


@pytest.mark.parametrize(("existing", "first"), [(0, 1), (41, 41)])
def test_serial_keys_continue_after_max_existing_key(spark, existing, first):
    keyed_df = assign_serial_keys(
        spark.range(2).toDF("line"), ["line"], spark.range(existing), "id"
    )
    assert_same_rows(keyed_df, [(first, 0), (first + 1, 1)])


def test_hot_key_is_split_across_ranges(spark):
    ranges_df = assign_ranges(
        spark.createDataFrame(generate_skewed_events(1, 800), EVENTS_SCHEMA),
        ["key"],
        ["time", "id"],
    )
    assert (
        max(row["count"] for row in ranges_df.groupBy("_range").count().collect()) < 200
    )


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark):
    left = generate_skewed_events(2, 300)
    right = generate_skewed_events(3, 12)

    def find_match(key, time):
        candidates = [
            (t, n)
            for k, t, n, _ in right
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    dfs = (spark.createDataFrame(rows, EVENTS_SCHEMA) for rows in (left, right))
    joined_df = asof_join(*dfs, ["key"], "time", ["id"], "match")
    assert_same_rows(
        joined_df.selectExpr("id", "match.id AS other"),
        [(n, find_match(key, time)) for key, time, n, _ in left],
    )


@pytest.mark.parametrize("hours", [0, 24, 36])
def test_time_range_join_returns_each_pair_once(spark, hours):
    left = generate_skewed_events(4, 60)
    right = generate_skewed_events(5, 40)
    expected = [
        (a[2], b[2])
        for a in left
        for b in right
        if None not in (*a[:2], *b[:2])
        and a[0] == b[0]
        and abs(a[1] - b[1]) <= timedelta(hours=hours)
    ]
    right_df = spark.createDataFrame(right, EVENTS_SCHEMA).toDF(
        "key", "other_time", "other_id", "other_state"
    )
    pairs_df = time_range_join(
        spark.createDataFrame(left, EVENTS_SCHEMA),
        right_df,
        ["key"],
        "time",
        "other_time",
        hours,
    )
    assert_same_rows(pairs_df.select("id", "other_id"), expected)


@pytest.mark.parametrize("steady", [False, True])
def test_validity_periods_merge_consecutive_rows_with_equal_state(spark, steady):
    rows = [
        (key, time, n, "x" if steady and key == "hot" else state)
        for key, time, n, state in generate_skewed_events(6, 300, nulls=False)
    ]
    expected = []
    for key, observations in groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(observations, lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, version, run[0][3], run[0][1], end, len(run))
            for version, (run, end) in enumerate(zip(runs, end_times), 1)
        ]
    assert_same_rows(
        build_validity_periods(
            spark.createDataFrame(rows, EVENTS_SCHEMA),
            ["key"],
            "time",
            ["id"],
            ["state"],
        ),
        expected,
    )


def test_get_latest_rows_keeps_whole_row_and_treats_null_as_oldest(spark):
    df = spark.createDataFrame(
        [("a", None, 9, "old"), ("a", 1, 1, "tied"), ("a", 1, 2, None)],
        "key string, t int, id int, v string",
    )
    assert get_latest_rows(df, ["key"], ["t", "id"]).collect() == [("a", 1, 2, None)]


def test_top_k_returns_first_rows_per_group(spark):
    df = spark.range(1000).selectExpr("id < 2 AS small", "id")
    expected = [(True, 0, 1), (True, 1, 2), (False, 2, 1), (False, 3, 2), (False, 4, 3)]
    assert_same_rows(get_top_k_rows(df, ["small"], ["id"], 3, "rank"), expected)


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark):
    df = spark.range(1000).selectExpr("id < 10 AS small", "id")
    sample_df = stratified_sample(df, ["small"], "id", 99)
    assert_same_rows(
        sample_df.groupBy("small", "weight").count(),
        [(True, 1.0, 10), (False, 10.0, 99)],
    )
    assert_same_rows(
        sample_df, stratified_sample(df.repartition(5), ["small"], "id", 99)
    )
