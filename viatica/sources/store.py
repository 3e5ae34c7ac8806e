"""A versioned store of Parquet tables with atomic multi-table commits.

Spark's overwrite mode truncates a table before writing and only covers one table. Here every write
goes to a new folder, and a small version manifest then lists the folders that make up each table::

    warehouse/_versions/0000000002.json
    warehouse/dim_pais/<id>/part-*.parquet
    warehouse/hechos_indicadores_pais/<id>/part-*.parquet

A job that fails before writing its manifest leaves no changes visible to readers. Data is never
overwritten or deleted. A table missing from the manifest is read from ``<table>.parquet``, so a
plain folder of Parquet tables is also a valid store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica import filesystem
from viatica.operators.columns import conform_to_schema, add_missing_columns
from viatica.scratch import create_scratch_folder
from viatica.session import run_concurrently
from viatica.tables import Table


class ConcurrentCommitError(RuntimeError):
    """Another writer published a version after this store was opened."""


class Store:
    """A snapshot of the tables at a location, taken on open and updated by this instance's own commits.

    If no location is given, a new scratch store is created that lasts until the application ends.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = filesystem.to_absolute_uri(
            spark, str(location or create_scratch_folder(spark, "tables"))
        )
        self._versions = f"{self.location}/_versions"
        self._state: dict[str, Any] = {"version": 0, "tables": {}, "marks": {}}
        if latest_manifest := filesystem.last_glob_match(
            spark, f"{self._versions}/*.json"
        ):
            self._state = json.loads(filesystem.read_text(spark, latest_manifest))

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def marks(self) -> Mapping[str, Any]:
        """Metadata that jobs commit along with their data, such as input offsets."""
        return self._state["marks"]

    def folders(self, table: Table) -> list[str]:
        """Return a table's data folders, or an empty list if the table is empty or missing."""
        entry = self._state["tables"].get(table.name)
        if entry is None:
            unversioned_path = f"{self.location}/{table.name}.parquet"
            return (
                [unversioned_path]
                if filesystem.exists(self.spark, unversioned_path)
                else []
            )
        if entry["schema"] != table.schema:
            raise ValueError(
                f"{table.name} is stored as ({entry['schema']}), not as ({table.schema})."
            )
        return [self._absolute(folder) for folder in entry["folders"]]

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._state["tables"] or bool(self.folders(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table using its declared schema."""
        return read_folders(self.spark, table, self._existing_folders(table))

    def sql(self, query: str, *tables: Table) -> DataFrame:
        """Run a Spark SQL query, binding each ``{name}`` placeholder to the stored table of that name."""
        return self.spark.sql(
            query, **{table.name: self.read(table) for table in tables}
        )

    def create(self, *tables: Table) -> Store:
        """Create any missing tables as empty tables with their declared schemas."""
        if missing_tables := [table for table in tables if not self.has(table)]:
            self.commit({table: [] for table in missing_tables})
        return self

    def stage(
        self,
        table: Table,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        subfolder: str = "",
    ) -> str:
        """Write rows to a new folder, matching columns by name. Readers ignore it until it is committed."""
        folder = f"{self.location}/{table.name}/{uuid.uuid4().hex}/{subfolder}".rstrip(
            "/"
        )
        conform_to_schema(df, table.fields).write.parquet(
            folder, partitionBy=list(partition_by) or None
        )
        return folder

    def stage_all(
        self, dfs_by_table: Mapping[Table, DataFrame]
    ) -> dict[Table, list[str]]:
        """Stage several tables concurrently. The result can be passed to ``commit``."""
        folders = run_concurrently(
            self.spark,
            *(partial(self.stage, table, df) for table, df in dfs_by_table.items()),
        )
        return {table: [folder] for table, folder in zip(dfs_by_table, folders)}

    def stage_split(
        self,
        df: DataFrame,
        condition: str,
        matched_table: Table,
        unmatched_table: Table,
    ) -> dict[Table, list[str]]:
        """Stage rows matching a SQL condition as one table and the rest as another, in a single pass."""
        matched_only_columns = [
            name
            for name in matched_table.columns
            if name not in unmatched_table.columns
        ]
        unmatched_only_fields = {
            field.name: field.type
            for field in unmatched_table.fields
            if field.name not in matched_table.columns
        }
        routed_df = (
            df.withColumn("is_chosen", F.expr(f"({condition}) IS TRUE"))
            .withColumns(
                {
                    name: F.expr(f"if(is_chosen, `{name}`, NULL)")
                    for name in matched_only_columns
                }
            )
            .withColumns(
                {
                    name: F.expr(f"if(is_chosen, NULL, `{name}`)")
                    for name in unmatched_only_fields
                }
            )
        )
        folder = self.stage(
            matched_table.extended(**unmatched_only_fields, is_chosen="boolean"),
            routed_df,
            partition_by=["is_chosen"],
        )
        written_partitions = filesystem.children(self.spark, folder)
        partitions = {
            matched_table: "is_chosen=true",
            unmatched_table: "is_chosen=false",
        }
        return {
            table: [f"{folder}/{partition}"] if partition in written_partitions else []
            for table, partition in partitions.items()
        }

    def commit(
        self,
        folders_by_table: Mapping[Table, Sequence[str]],
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit a new version in which each given table consists of exactly the given folders."""
        tables = dict(self._state["tables"])
        for table, folders in folders_by_table.items():
            relative_paths = [
                folder.removeprefix(f"{self.location}/") for folder in folders
            ]
            tables[table.name] = {"schema": table.schema, "folders": relative_paths}
        version = self.version + 1
        state = {
            "version": version,
            "tables": tables,
            "marks": {**self.marks, **(marks or {})},
        }
        try:
            filesystem.create_text_atomically(
                self.spark,
                self._versions,
                f"{version:010d}.json",
                json.dumps(state, indent=1),
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.location} changed while this job ran. Run it again."
            ) from error
        self._state = state

    def publish(
        self,
        replace: Mapping[Table, DataFrame] | None = None,
        append: Mapping[Table, DataFrame] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> Store:
        """Replace some tables and append to others in a single atomic commit."""
        existing_folders = {table: self.folders(table) for table in append or {}}
        staged_folders = self.stage_all({**(replace or {}), **(append or {})})
        self.commit(
            {
                table: existing_folders.get(table, []) + folders
                for table, folders in staged_folders.items()
            },
            marks,
        )
        return self

    def copy(self, tables: Iterable[Table], location: str | None = None) -> Store:
        """Shallow-clone tables into another store. Data files are immutable, so both stores share them."""
        target = Store(self.spark, location)
        target.commit({table: self._existing_folders(table) for table in tables})
        return target

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from older versions and failed jobs, for a retention job to delete.

        Deletion is safe only when no reader has an older version open, no job is writing and no ``copy`` needs them.
        """
        entries = self._state["tables"]
        referenced_folders = {
            "/".join(folder.split("/")[:2])
            for entry in entries.values()
            for folder in entry["folders"]
        }
        return [
            f"{self.location}/{name}/{child}"
            for name in entries
            for child in filesystem.children(self.spark, f"{self.location}/{name}")
            if f"{name}/{child}" not in referenced_folders
        ]

    def _existing_folders(self, table: Table) -> list[str]:
        folders = self.folders(table)
        if not folders and not self.has(table):
            raise FileNotFoundError(
                f"There is no table {table.name} in {self.location}."
            )
        return folders

    def _absolute(self, folder: str) -> str:
        return folder if ":/" in folder else f"{self.location}/{folder}"


def read_folders(
    spark: SparkSession, table: Table, folders: Sequence[str]
) -> DataFrame:
    """Read zero or more Parquet folders as one table, even if their columns differ.

    Declared columns missing from a folder are read as null, and undeclared columns are ignored.
    """
    if not folders:
        return add_missing_columns(spark.range(0).select(), table.fields)
    return spark.read.schema(table.schema).parquet(*folders)


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the same snapshot of a store."""
    store = Store(spark, location)
    return [store.read(table) for table in tables]
