"""Per-group deduplication, top-k selection and sampling that discard most rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 64


def get_latest_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` in each group, with nulls sorting lowest.

    Partial aggregation lets each task reduce a hot key to one row before the shuffle. Keyword
    arguments add further per-group aggregates, or replace columns of the same name.
    """
    other_cols = [
        column
        for column in df.columns
        if column not in (*group_cols, *order_cols, *aggregates)
    ]
    latest_df = df.groupBy(*group_cols).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_latest"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    return latest_df.select(*group_cols, "_latest.*", *aggregates)


def get_top_k_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    ``order_cols`` must define a total order. Each task sends its local top ``k`` for a group to one of
    64 salt buckets, so the task that computes the group's final ranking sees at most ``64 * k`` rows.
    """
    df = df.withColumn("_heat", F.spark_partition_id() % _SALT_BUCKETS)
    salted_window = Window.partitionBy(*group_cols, "_heat").orderBy(*order_cols)
    group_window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    for window in (salted_window, group_window):
        df = df.withColumn(rank_col, F.row_number().over(window)).filter(
            F.col(rank_col) <= k
        )
    return df.withColumn(rank_col, F.col(rank_col).cast("bigint")).drop("_heat")


def stratified_sample(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``sample_size`` rows per non-null group, with ``weight`` as the row count each represents.

    The rows with the smallest id hashes are selected, so sampling is uniform, without replacement and
    independent of row order.
    """
    sampled_df = get_top_k_rows(
        df, group_cols, [F.xxhash64(F.lit(seed), id_col), id_col], sample_size, "_draw"
    )
    weights_df = df.groupBy(*group_cols).agg(
        F.expr(f"count(*) / least(count(*), {sample_size}) AS weight")
    )
    return sampled_df.join(weights_df, list(group_cols)).select(*df.columns, "weight")
