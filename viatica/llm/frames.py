"""Shared Spark helpers for corpus operators: job execution, text sanitization and lookup joins."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from viatica.llm.key_filter import split_by_keys
from viatica.operators.joins import skew_join
from viatica.scratch import create_intermediate_folder, releasing_intermediates
from viatica.sizing import estimate_scan_bytes

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_BYTES = 4 * 2**20

_SPARK_CONF = {
    # Every step materializes its output, so its shuffle files can be deleted as soon as it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows contain full documents. Smaller batches limit task memory when long documents are adjacent.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


@contextmanager
def corpus_job(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings tuned for full documents, and clean up intermediates on exit."""
    original_conf = {name: spark.conf.get(name) for name in _SPARK_CONF}
    try:
        for name, value in _SPARK_CONF.items():
            spark.conf.set(name, value)
        with releasing_intermediates(spark):
            yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def runs_to_storage(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to run eagerly in a ``corpus_job`` and write its result to shared storage."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        output_path = create_intermediate_folder(spark)
        with corpus_job(spark):
            result = operator(df, *args, **kwargs)
            result.write.mode("append").parquet(output_path)
        return spark.read.schema(result.schema).parquet(output_path)

    return wrapper


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def keyed_schema(df: DataFrame, key: str, fields_ddl: str) -> StructType:
    """Build a schema with the ``key`` column, typed as in ``df``, followed by the fields in ``fields_ddl``."""
    return StructType(
        [
            StructField(key, df.schema[key].dataType),
            *StructType.fromDDL(fields_ddl).fields,
        ]
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's files are small enough to broadcast."""
    size_bytes = estimate_scan_bytes(df)
    return size_bytes is not None and size_bytes <= MAX_BROADCAST_BYTES


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join a materialized lookup table to a DataFrame that is expensive to shuffle.

    Supports ``inner``, ``left``, ``left_semi`` and ``left_anti`` joins. A small lookup table is broadcast.
    Otherwise, only rows that pass a Bloom filter of its join keys are shuffled.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    candidates, unmatched = split_by_keys(df, lookup_df, on)
    joined = skew_join(candidates, lookup_df, on, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its class definition, so executors don't need the package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def bounded_sample(df: DataFrame, key: str, n_rows: int, size: int) -> DataFrame:
    """Deterministically sample at most ``size`` of a DataFrame's ``n_rows`` rows by hashing ``key``."""
    key_hash = F.xxhash64(key)
    return (
        df.filter(F.pmod(key_hash, F.lit(max(n_rows, 1))) < size)
        .orderBy(key_hash)
        .limit(size)
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring labels other than 0 and 1 and resolving conflicts to 1."""
    return (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
