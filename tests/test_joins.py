"""Tests that the join operators match Spark's built-in joins and that Spark splits their skewed partitions."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    AGGRESSIVE_SKEW_JOIN_CONF,
    assert_same_rows,
    get_executed_plan,
    settings,
)
from viatica.operators.joins import (
    attach_summary,
    join_children,
    outer_join,
    salted_join,
    skew_join,
    translate,
)
from viatica.scratch import materialize
from viatica.sizing import estimate_scan_bytes


def make_keyed_df(spark, value_col, *keys):
    return spark.createDataFrame(
        list(zip(keys, range(len(keys)))), f"key string, {value_col} int"
    )


def make_skewed_df(spark, value_col):
    """Return 30,000 rows, a third of which have join key 0."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"md5(string(id)) AS {value_col}"
    )


def make_uniform_df(spark, value_col):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id AS key", f"id AS {value_col}"
    )


def test_outer_join_equals_chained_full_joins(spark):
    a = make_keyed_df(spark, "a", "x", "x", "y", None)
    b = make_keyed_df(spark, "b", "x", "z", "z", None)
    c = make_keyed_df(spark, "c", "z", "w", "x", "x")
    assert_same_rows(
        outer_join([a, b, c], "key"), a.join(b, "key", "full").join(c, "key", "full")
    )


def test_join_children_equals_chained_left_joins(spark):
    parents_df = make_keyed_df(spark, "p", "x", "y", "z")
    a = make_keyed_df(spark, "a", "x", "x", "orphan", None)
    b = make_keyed_df(spark, "b", "x", "y", "y")
    assert_same_rows(
        join_children(parents_df, [a, b], "key"),
        parents_df.join(a, "key", "left").join(b, "key", "left"),
    )


@pytest.mark.parametrize("as_frame", [True, False])
def test_translate_applies_a_single_exact_match_lookup(spark, as_frame):
    mapping = {"a": "b", "b": "c"}
    lookup = spark.createDataFrame(list(mapping.items())) if as_frame else mapping
    translated_df = translate(
        make_keyed_df(spark, "n", "a", "b", "A", None), "key", lookup
    )
    assert_same_rows(translated_df, [("b", 0), ("c", 1), ("A", 2), (None, 3)])


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(TypeError):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize(
    "join",
    [
        pytest.param(
            lambda skewed_df, a, b: skew_join(
                skewed_df, a.groupBy("key").count(), ["key"]
            ),
            id="with an aggregate",
        ),
        pytest.param(
            lambda skewed_df, a, b: skew_join(
                skewed_df, skew_join(a, b, ["key"]), ["key"]
            ),
            id="with another join",
        ),
        pytest.param(
            lambda skewed_df, a, b: skew_join(skewed_df, a, ["key"])
            .groupBy("key")
            .agg(F.max("hot")),
            id="then aggregated",
        ),
        pytest.param(
            lambda skewed_df, a, b: join_children(a, [b, skewed_df], "key"),
            id="as the optional side",
        ),
        pytest.param(
            lambda skewed_df, a, b: outer_join([a, b, skewed_df], "key"),
            id="in a full outer join",
        ),
    ],
)
def test_skewed_key_is_split_across_tasks(spark, join):
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert "skew=true" in get_executed_plan(
            join(
                make_skewed_df(spark, "hot"),
                make_uniform_df(spark, "a"),
                make_uniform_df(spark, "b"),
            )
        )


@pytest.mark.parametrize(
    ("how", "size_is_known"), [("inner", True), ("left", True), ("inner", False)]
)
def test_salted_join_balances_partitions_and_preserves_results(
    spark, many_partitions, how, size_is_known
):
    skewed_df = materialize(make_skewed_df(spark, "text"))
    uniform_df = make_uniform_df(spark, "a").filter("key < 20000")
    if not size_is_known:
        skewed_df = spark.createDataFrame(skewed_df.collect(), skewed_df.schema)
        assert estimate_scan_bytes(skewed_df) is None
    joined_df = salted_join(skewed_df, uniform_df, "key", "text", how)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)
    assert_same_rows(joined_df, skewed_df.join(uniform_df, "key", how))


def test_summary_is_broadcast_only_below_the_threshold(spark):
    df = make_skewed_df(spark, "text")
    assert "BroadcastHashJoin" in get_executed_plan(
        attach_summary(df, df.groupBy("key").count(), ["key"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "BroadcastHashJoin" not in get_executed_plan(
            attach_summary(df, df.groupBy("key").count(), ["key"])
        )
