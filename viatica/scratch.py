"""Scratch space for intermediate results, kept in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from viatica import filesystem

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Make an empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = (
        f"{_get_scratch_root(spark).rstrip('/')}/viatica-{label}-{uuid.uuid4().hex}"
    )
    fs, path = filesystem.resolve_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def create_intermediate_folder(spark: SparkSession) -> str:
    """Create a scratch folder that the enclosing ``releasing_intermediates`` block, if any, deletes on exit."""
    folder = create_scratch_folder(spark, "intermediate")
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    This truncates lineage and freezes nondeterministic results. It also gives Spark accurate
    size statistics, so a later join broadcasts the result only when it really is small.
    """
    spark = df.sparkSession
    folder = create_intermediate_folder(spark)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete intermediates created in the block on exit. Intended for jobs that write their own output."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            fs, path = filesystem.resolve_path(spark, folder)
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)
