"""Equi-joins that stay parallel when the join key is skewed.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both inputs
come directly from a shuffle, nothing downstream relies on the join's partitioning, and the skewed
side is not the null-supplying side of an outer join. These operators ensure all three conditions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.operators.columns import union_all
from viatica.scratch import materialize
from viatica.sizing import is_broadcastable, sample_for_planning

# With divisor N, a key is salted if it holds more than 1/N of the rows, so there are fewer than N hot keys.
_HOT_KEY_SHARE_DIVISOR = 25


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on same-named columns, forcing dedicated shuffles so that AQE can split hot keys.

    One bit of the keys' hash is added as an extra join key. It does not affect matches and compresses to
    almost nothing. No adjacent join or aggregate shares that partitioning, so Spark cannot fuse one
    with this join into a stage that AQE can no longer split.
    """
    for key in join_keys:
        if (
            left_df.schema[key].dataType.simpleString()
            != right_df.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"Join key {key} must have the same type on both sides.")
    hash_bit = F.xxhash64(*join_keys).bitwiseAND(1)
    joined_df = left_df.withColumn("_key_hash", hash_bit).join(
        right_df.withColumn("_key_hash", hash_bit), [*join_keys, "_key_hash"], how
    )
    return joined_df.drop("_key_hash")


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    id_col: str,
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left ``skew_join``, salting the hot keys of ``left_df`` to spread them across all tasks.

    AQE only splits a partition once it is very large and five times the median size. For joins that
    dominate a job's cost, this detects the few hot keys from a sample up front. Their rows are salted
    by ``id_col``, and only the matching rows of ``right_df`` are replicated.

    Pass a cheaper ``sample`` of the key column if ``left_df`` is expensive to compute. Sampling is skipped
    for streaming input, or when either side is known to be small enough for Spark to broadcast.
    """
    if left_df.isStreaming or is_broadcastable(left_df) or is_broadcastable(right_df):
        return skew_join(left_df, right_df, [join_key], how)
    hot_keys = _find_hot_keys(
        sample_for_planning(left_df) if sample is None else sample, join_key
    )
    n_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Never use more salts than a key has rows, so replicated rows cannot outnumber the joined rows.
    n_salts = F.when(
        F.col(join_key).isin(list(hot_keys)),
        min([4 * n_partitions, *hot_keys.values()]),
    ).otherwise(1)
    salted_df = left_df.withColumn("_salt", F.pmod(F.hash(id_col), n_salts))
    replicated_df = right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return skew_join(salted_df, replicated_df, [join_key, "_salt"], how).drop("_salt")


def attach_summary(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-group summary back to the detail rows, avoiding a shuffle if the summary is small.

    The summary is materialized first. Spark then broadcasts it if its measured size is under the
    session's threshold, and shuffles both sides otherwise.
    """
    return skew_join(df, materialize(summary_df), join_keys, how)


def join_children(
    parent_df: DataFrame, child_dfs: Sequence[DataFrame], join_key: str
) -> DataFrame:
    """Left-join several one-to-many child tables to a parent table whose key is unique and not null.

    The skew in such a join is on the null-supplying side, which AQE cannot split. Each child table is
    therefore padded with a row of nulls for every missing parent key and then inner-joined.
    """
    _, *padded_dfs = _pad_missing_keys(
        [parent_df, *child_dfs], join_key, wanted="bit_get(sides, 0) = 1"
    )
    return reduce(lambda acc, df: skew_join(acc, df, [join_key]), padded_dfs, parent_df)


def outer_join(dfs: Sequence[DataFrame], join_key: str) -> DataFrame:
    """Full outer join any number of DataFrames that share only the join key column.

    Spark never splits a partition of a full outer join, so each DataFrame is padded with a row of nulls
    for every missing key, after which inner joins drop no rows. Rows with a null key never match and
    are kept as separate rows. Each input is read three times, so materialize expensive ones.
    """
    padded_dfs = _pad_missing_keys(
        [df.filter(F.isnotnull(join_key)) for df in dfs], join_key
    )
    joined_df = reduce(lambda acc, df: skew_join(acc, df, [join_key]), padded_dfs)
    return union_all([joined_df, *(df.filter(F.isnull(join_key)) for df in dfs)])


def translate(
    df: DataFrame,
    column: str,
    lookup: DataFrame | Mapping[str, str],
    id_col: str | None = None,
) -> DataFrame:
    """Replace a column's values with a single exact-match lookup. Unmatched values and nulls are unchanged.

    ``lookup`` is a two-column DataFrame of unique source values and their targets. A small lookup can
    be passed as a mapping instead, which avoids the join. If ``id_col`` is given, hot keys are salted.
    """
    if isinstance(lookup, Mapping):
        return df.withColumn(column, _map_values(column, lookup)) if lookup else df
    lookup_df = lookup.toDF(column, "_target")
    if id_col:
        joined_df = salted_join(df, lookup_df, column, id_col, "left")
    else:
        joined_df = skew_join(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_target", column)).select(
        df.columns
    )


def _pad_missing_keys(
    dfs: Sequence[DataFrame], join_key: str, wanted: str = "true"
) -> list[DataFrame]:
    """Pad each DataFrame with a row of nulls per missing key, finding all such keys in one shuffle.

    ``wanted`` filters the keys. It is a SQL predicate on the ``sides`` bitmask, where bit i is set if ``dfs[i]`` has the key.
    """
    key_presence_df = (
        union_all(
            df.select(join_key, F.lit(1 << side).alias("sides"))
            for side, df in enumerate(dfs)
        )
        .groupBy(join_key)
        .agg(F.bit_or("sides").alias("sides"))
        .filter(wanted)
    )
    return [
        union_all(
            [df, key_presence_df.filter(f"bit_get(sides, {side}) = 0").select(join_key)]
        )
        for side, df in enumerate(dfs)
    ]


def _find_hot_keys(sample: DataFrame, join_key: str) -> dict[object, int]:
    keys_df = sample.filter(F.isnotnull(join_key))
    top_keys, sample_size = keys_df.selectExpr(
        f"approx_top_k(`{join_key}`, {_HOT_KEY_SHARE_DIVISOR})", "count(*)"
    ).first()
    return {
        value: count
        for value, count in top_keys
        if count * _HOT_KEY_SHARE_DIVISOR > sample_size
    }


def _map_values(column: str, lookup: Mapping[str, str]) -> Column:
    lookup_map = F.map_from_arrays(F.lit(list(lookup)), F.lit(list(lookup.values())))
    return F.coalesce(F.try_element_at(lookup_map, column), column)
