"""Row numbers and running aggregates for data too large to sort in a single task.

A window function processes each group in one task. These operators instead range-partition the rows
into similar sizes regardless of key skew, process each range independently, and carry one summary
per range forward to later ranges. Spark picks range boundaries by sampling, so the ranges are
materialized to shared storage once. Recomputation after an executor loss then cannot move a boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viatica.scratch import materialize

_LINES_PER_BLOCK = 2**19


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers, starting at ``after + 1``, as the first column.

    Rows that tie on ``order_cols`` land in the same partition, so end the ordering with a
    tiebreaker column if there may be many ties.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _position",
        )
    )
    # Collects only one row per shuffle partition, regardless of data size.
    range_stats = (
        sorted_df.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (max((range_id for range_id, _, _ in range_stats), default=0) + 1)
    for range_id, first_position, row_count in sorted(range_stats):
        offsets[range_id] = after + 1 - first_position
        after += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.select(
        F.expr(f"_position + {offset_expr}").alias(output_col), *df.columns
    )


def add_row_numbers_by_line(
    df: DataFrame, file_col: str, line_col: str, output_col: str
) -> DataFrame:
    """Number rows as in ``add_row_numbers``, ordered by file and line. Each (file, line) pair must be unique.

    Blocks of lines serve as the ranges, so nothing is sampled or materialized. Only the per-block counts go to a single task.
    """
    block_cols = [file_col, "_block"]
    blocks_df = df.withColumn("_block", F.expr(f"`{line_col}` div {_LINES_PER_BLOCK}"))
    preceding_count = F.sum("count").over(Window.orderBy(*block_cols)) - F.col("count")
    offsets_df = (
        blocks_df.groupBy(*block_cols)
        .count()
        .select(*block_cols, preceding_count.alias("_offset"))
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy(*block_cols).orderBy(line_col)
    )
    return blocks_df.join(offsets_df, block_cols).select(
        row_number.alias(output_col), *df.columns
    )


def assign_serial_keys(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    existing_df: DataFrame,
    key_col: str,
) -> DataFrame:
    """Assign consecutive surrogate keys, continuing after the existing table's maximum key or starting at 1."""
    return add_row_numbers(
        df, order_cols, key_col, after=existing_df.agg(F.max(key_col)).first()[0] or 0
    )


def assign_ranges(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition by ``group_cols``, then ``order_cols``, and add the ``_range`` ID for ``with_preceding_aggregate``."""
    ranges_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    # Use one task per range. Hash partitioning could send several ranges of a skewed group to the same task.
    n_partitions = max(
        len(ranges_df.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
    )
    return ranges_df.repartitionById(n_partitions, "_range")


def with_preceding_aggregate(
    ranges_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add an aggregate of ``value`` over all preceding rows in the group. It is null for the group's first row.

    ``aggregate`` must give the same result when reapplied to partial aggregates, as sum and max do, and
    ``combine`` is its binary form. ``ranges_df`` must come from ``assign_ranges`` with the same columns.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    ranges_df = ranges_df.withColumn("_group", F.struct(*group_cols))
    partial_aggs_df = ranges_df.groupBy("_range", "_group").agg(
        aggregate(value).alias("_carried")
    )
    cross_range_window = (
        Window.partitionBy("_group").orderBy("_range").rowsBetween(*preceding_frame)
    )
    carry_df = partial_aggs_df.withColumn(
        "_carried", aggregate(F.col("_carried")).over(cross_range_window)
    )
    # Only a range's first group can start in an earlier range, so at most one row per range is broadcast.
    carry_df = F.broadcast(carry_df.filter("_carried IS NOT NULL"))

    local_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order_cols)
        .rowsBetween(*preceding_frame)
    )
    local_agg = F.col(output_col)
    carried_agg = F.col("_carried")
    return (
        ranges_df.withColumn(output_col, aggregate(value).over(local_window))
        .join(carry_df, ["_range", "_group"], "left")
        .withColumn(
            output_col,
            F.coalesce(combine(carried_agg, local_agg), carried_agg, local_agg),
        )
        .drop("_group", "_carried")
    )
