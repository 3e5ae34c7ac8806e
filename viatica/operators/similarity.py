"""Fuzzy string joins on edit distance, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatica.operators.joins import skew_join
from viatica.scratch import materialize
from viatica.sizing import repartition_small_input


def edit_distance_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_distance: int
) -> DataFrame:
    """Return all row pairs whose strings are within ``max_distance`` edits, with their Levenshtein ``distance``.

    Uses symmetric deletion: two strings k edits apart become equal after deleting at most k characters
    from each. Each string's deletion variants serve as blocking keys, and only strings that share a key
    are compared. No match is missed, and a common prefix such as 'Republic of' does not create a hot
    key, because a key covers all but k characters of the string.

    A string of length L has about L^k / k! keys, which suits short strings such as names. Only keys and
    row ids are shuffled to find candidates, and each candidate pair is compared once. The two sides
    must not share column names.
    """
    indexed_left = _with_row_ids(
        _filter_by_length(left, left_col, right.select(right_col), max_distance),
        "_left",
    )
    indexed_right = _with_row_ids(
        _filter_by_length(right, right_col, left.select(left_col), max_distance),
        "_right",
    )
    left_keys = _generate_deletion_keys(indexed_left, left_col, max_distance).select(
        "_key", "_left"
    )
    right_keys = _generate_deletion_keys(indexed_right, right_col, max_distance).select(
        "_key", "_right"
    )
    # Force a sort-merge join: Spark estimates the keys' size before the explode and would broadcast 100x too much.
    candidates_df = (
        left_keys.join(right_keys.hint("merge"), "_key")
        .select("_left", "_right")
        .distinct()
    )
    return (
        skew_join(
            skew_join(candidates_df, indexed_left, ["_left"]), indexed_right, ["_right"]
        )
        .select(
            *left.columns,
            *right.columns,
            F.levenshtein(left_col, right_col, max_distance).alias("distance"),
        )
        .filter("distance >= 0")
    )


def _with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    return repartition_small_input(
        materialize(df.withColumn(id_col, F.monotonically_increasing_id()))
    )


def _filter_by_length(
    df: DataFrame, text_col: str, other_df: DataFrame, max_distance: int
) -> DataFrame:
    """Drop strings too long to match any in ``other_df``, so that an oversized outlier generates no keys."""
    max_length = other_df.toDF("text").agg(F.max(F.length("text"))).scalar()
    return df.filter(F.length(text_col) <= max_length + max_distance)


def _generate_deletion_keys(
    df: DataFrame, text_col: str, max_deletions: int
) -> DataFrame:
    """Generate one keyed row per way to delete up to ``max_deletions`` characters, from left to right.

    Deleting past the last character is a no-op. In a run of repeated characters only the first is
    deleted, since the other positions would produce duplicate keys.
    """
    variants_df = df.withColumns({"_rest": F.col(text_col), "_from": F.lit(1)})
    for _ in range(max_deletions):
        variants_df = (
            variants_df.withColumn(
                "_cut", F.expr("explode(sequence(_from, length(_rest) + 1))")
            )
            .filter(
                "_cut = _from OR substr(_rest, _cut, 1) != substr(_rest, _cut - 1, 1)"
            )
            .withColumns(
                {
                    "_rest": F.expr("left(_rest, _cut - 1) || substr(_rest, _cut + 1)"),
                    "_from": F.col("_cut"),
                }
            )
        )
    return variants_df.select(*df.columns, F.xxhash64("_rest").alias("_key"))
