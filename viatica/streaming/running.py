"""Helpers for reading landing folders as streams and writing streams with exactly-once semantics.

Setting ``interval``, such as '1 minute', keeps a query running on a processing-time trigger. Without
it, the query processes all available files and stops, which suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from viatica import filesystem
from viatica.operators.columns import conform_to_schema
from viatica.scratch import releasing_intermediates
from viatica.sources.files import scan_lines
from viatica.sources.store import Store, read_folders
from viatica.tables import Table

BatchJob = Callable[[DataFrame, Store], Mapping[Table, Sequence[str]]]


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder using the table's declared schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(table.schema)
        .parquet(folder)
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text lines from a landing folder. Use ``files.with_line_numbers`` to number each batch's lines."""
    return scan_lines(
        _create_stream_reader(spark, files_per_batch).schema("value string"), folder
    )


def append_rows(
    stream: DataFrame, table: Table, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a table in the store at ``output``, using Spark's exactly-once file sink."""
    writer = conform_to_schema(stream, table.fields).writeStream.format("parquet")
    return _start_query(
        writer.option("path", f"{output}/{table.name}.parquet"),
        output,
        table.name,
        interval,
    )


def commit_batches(
    stream: DataFrame,
    job: BatchJob,
    name: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``job`` on each micro-batch and commit its staged changes to the store at ``output``.

    The batch ID is saved with the commit, so an already committed batch is skipped if Spark replays it on restart.
    """
    batch_id_key = f"{name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, output)
        last_committed_id = store.marks.get(batch_id_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"The checkpoint in {output} is behind its tables. Start again with a new output."
            )
        if batch_id > last_committed_id:
            with releasing_intermediates(store.spark):
                store.commit(job(batch_df, store), {batch_id_key: batch_id})

    return _start_query(
        stream.writeStream.foreachBatch(commit_batch), output, name, interval
    )


def stage_append(
    store: Store, table: Table, new_folders: Sequence[str], max_folders: int = 100
) -> list[str]:
    """Return the table's folders after an append, compacted as needed by ``compact_folders``."""
    return compact_folders(
        store, table, [*store.folders(table), *new_folders], max_folders
    )


def compact_folders(
    store: Store,
    table: Table,
    folders: list[str],
    max_folders: int,
    subfolder: str = "",
) -> list[str]:
    """Return folders holding the same rows, compacting the smaller half into one if ``max_folders`` is exceeded."""
    if len(folders) <= max_folders:
        return folders
    folders = sorted(
        folders,
        key=lambda folder: filesystem.size_in_bytes(store.spark, folder),
        reverse=True,
    )
    large_folders = folders[: max_folders // 2]
    small_folders = folders[max_folders // 2 :]
    return [
        *large_folders,
        store.stage(
            table, read_folders(store.spark, table, small_folders), subfolder=subfolder
        ),
    ]


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that supports upserts and exposes one row per key.

    ``merge`` reduces rows to one per key and must give the same result for any row order or batching.
    Rewriting a large table for each small batch would cause heavy write amplification, so merged
    batches are written as deltas and compacted into the base table once they reach a size or count
    threshold. Pending deltas are merged at read time.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]
    max_pending_share: float = 0.25
    max_pending_batches: int = 100

    def read(self, store: Store) -> DataFrame:
        """Read the table with one row per key. The result is empty before the first batch."""
        folders = store.folders(self.table)
        df = read_folders(store.spark, self.table, folders)
        return self.merge(df).select(*self.table.columns) if len(folders) > 1 else df

    def stage(self, store: Store, updates_df: DataFrame) -> list[str]:
        """Stage an upsert and return the folders that make up the updated table."""
        updates_df = conform_to_schema(updates_df, self.table.fields)
        folders = store.folders(self.table)
        if self._is_due(store.spark, folders):
            return [
                store.stage(
                    self.table,
                    self.merge(store.read(self.table).unionByName(updates_df)),
                )
            ]
        return [*folders, store.stage(self.table, self.merge(updates_df))]

    def _is_due(self, spark: SparkSession, folders: Sequence[str]) -> bool:
        if len(folders) < 2:
            return False
        base_size, *pending_sizes = (
            filesystem.size_in_bytes(spark, folder) for folder in folders
        )
        return (
            len(pending_sizes) >= self.max_pending_batches
            or sum(pending_sizes) >= self.max_pending_share * base_size
        )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files last modified more than a week before the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _start_query(
    writer: DataStreamWriter, output: str, name: str, interval: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{output}/_checkpoints/{name}").start()
