"""Temporal joins and change histories that spread hot keys across many tasks."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatica.functions.missing import all_not_null
from viatica.operators.columns import union_all
from viatica.operators.joins import skew_join
from viatica.operators.ordering import assign_ranges, with_preceding_aggregate


def asof_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    tiebreak_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Join each left row to the latest right row for its key at or before its time, as struct ``output_col``.

    Among right rows with equal timestamps, the one with the greatest ``tiebreak_cols`` is used. Null keys
    and timestamps never match. Both sides are unioned into one timeline, so no row pairs are generated.
    """
    other_cols = [
        column
        for column in right.columns
        if column not in (*join_keys, time_col, *tiebreak_cols)
    ]
    candidates_df = right.filter(all_not_null(*join_keys, time_col)).select(
        *join_keys,
        time_col,
        F.struct(time_col, *tiebreak_cols, *other_cols).alias("_offer"),
    )
    timeline_df = union_all([left, candidates_df])
    # Right rows sort before left rows with the same timestamp; the hash lets a hot timestamp span ranges.
    timeline_df = timeline_df.withColumns(
        {"_is_left": F.isnull("_offer"), "_spread": F.xxhash64(*timeline_df.columns)}
    )
    order_cols = [time_col, "_is_left", "_spread"]
    matched_df = with_preceding_aggregate(
        assign_ranges(timeline_df, join_keys, order_cols),
        join_keys,
        order_cols,
        output_col,
        F.col("_offer"),
        F.max,
        F.greatest,
    )
    return matched_df.filter("_is_left").select(*left.columns, output_col)


def time_bucket(time_col: str, hours: int) -> Column:
    """Return a timestamp's bucket index, using buckets of whole days that span at least ``hours``."""
    return F.expr(
        f"floor(unix_date(date(`{time_col}`)) / {max(math.ceil(hours / 24), 1)})"
    )


def time_range_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    hours: int,
) -> DataFrame:
    """Join rows with the same key whose timestamps are at most ``hours`` apart, in either direction.

    Time is split into buckets at least that long, and a left row is compared only with right rows in
    its own and the two adjacent buckets. This also spreads a hot key across many join keys.
    """
    left = left.withColumn("_period", time_bucket(left_time_col, hours))
    right_bucket = time_bucket(right_time_col, hours)
    right = right.withColumn(
        "_period", F.explode(F.sequence(right_bucket - 1, right_bucket + 1))
    )
    within_range = (
        f"abs(`{left_time_col}` - `{right_time_col}`) <= INTERVAL {hours} HOURS"
    )
    return (
        skew_join(left, right, [*join_keys, "_period"])
        .filter(within_range)
        .drop("_period")
    )


def build_validity_periods(
    df: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    tiebreak_cols: Sequence[str],
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history by collapsing each key's consecutive rows with equal ``tracked_cols``.

    Returns the key, ``version`` (starting at 1), the tracked values, ``valid_from``, ``valid_to`` (the next
    version's start, null for the latest) and ``n_rows``. ``time_col`` and ``tiebreak_cols`` must define a
    total order within each key.
    """
    order_cols = [time_col, *tiebreak_cols]
    state = F.struct(*tracked_cols)
    ranged_df = assign_ranges(
        df.select(*group_cols, *order_cols, *tracked_cols), group_cols, order_cols
    )
    observation = F.struct(*order_cols, state.alias("state"))
    lagged_df = with_preceding_aggregate(
        ranged_df, group_cols, order_cols, "_previous", observation, F.max, F.greatest
    )
    flagged_df = lagged_df.withColumn(
        "_opens", (~state.eqNullSafe(F.col("_previous.state"))).cast("bigint")
    )
    versioned_df = with_preceding_aggregate(
        flagged_df.drop("_previous"),
        group_cols,
        order_cols,
        "_opened",
        F.col("_opens"),
        F.sum,
        operator.add,
    )

    # Duplicate each version's first row into the previous version to supply that version's valid_to.
    exploded_df = versioned_df.selectExpr(
        "*", "explode(if(_opens = 1 AND _opened > 0, array(0, 1), array(0))) AS _closes"
    )
    in_version = F.col("_closes") == 0
    return exploded_df.groupBy(
        *group_cols, F.expr("coalesce(_opened, 0) + _opens - _closes").alias("version")
    ).agg(
        *(
            F.min(F.when(in_version, F.col(column))).alias(column)
            for column in tracked_cols
        ),
        F.min(time_col).alias("valid_from"),
        F.min(F.when(~in_version, F.col(time_col))).alias("valid_to"),
        F.count_if(in_version).alias("n_rows"),
    )
