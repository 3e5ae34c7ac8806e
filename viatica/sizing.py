"""Input size estimates and size-based optimizations. They affect query plans, never results."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROW_GROUP_BYTES = 128 * 2**20
SAMPLE_BYTES = 2**20
# Spark's default estimate for a source without size statistics, such as a database.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_scan_bytes(df: DataFrame) -> int | None:
    """Estimate a DataFrame's input size without executing it. Return None for streams and unknown sizes."""
    if df.isStreaming:
        return None
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        scans.apply(index).computeStats().sizeInBytes() for index in range(scans.size())
    )
    return size_bytes if size_bytes < _UNKNOWN_BYTES else None


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame's input size is within the session's broadcast join threshold."""
    size_bytes = estimate_scan_bytes(df)
    return (
        size_bytes is not None
        and size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def sample_for_planning(df: DataFrame) -> DataFrame:
    """Return a uniform sample of about one megabyte for planning, or all rows if the input size is unknown."""
    return df.sample(min(SAMPLE_BYTES / (estimate_scan_bytes(df) or 1), 1.0), seed=0)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small files across all cores before expensive per-row work such as parsing.

    A file no larger than one Parquet row group may be read by a single task. Larger inputs are
    already split by the scan and are returned unchanged, without a shuffle.
    """
    size_bytes = estimate_scan_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        size_bytes is None
        or size_bytes > ROW_GROUP_BYTES
        or 2 * len(df.inputFiles()) >= parallelism
    ):
        return df
    return df.repartition(parallelism)
