"""Test that multi-table commits are atomic and scratch files are written to the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, run_duckdb_query
from viatica import filesystem
from viatica.definitions import load_definition
from viatica.model import FACTS, SOURCE_TABLES, STAR_TABLES
from viatica.operators.constraints import ConstraintError, enforce_constraints
from viatica.scratch import materialize, create_scratch_folder, releasing_intermediates
from viatica.sources.store import ConcurrentCommitError, Store, read_folders
from viatica.steps.loading import typed_table_create
from viatica.tables import Field, Table, fields

A = Table("a", fields(id="bigint"), key="id")
B = Table("b", fields(id="bigint"))


def ids(store, table):
    return sorted(row.id for row in store.read(table).collect())


def test_reader_keeps_its_snapshot_when_tables_are_replaced(spark, tmp_path):
    writer = Store(spark, tmp_path).publish({A: spark.range(1), B: spark.range(1)})
    reader = Store(spark, tmp_path)
    writer.publish(replace={A: spark.range(5, 7)}, append={B: spark.range(5, 6)})
    new_reader = Store(spark, tmp_path)
    assert (ids(reader, A), ids(reader, B)) == ([0], [0])
    assert (ids(new_reader, A), ids(new_reader, B)) == ([5, 6], [0, 5])
    assert new_reader.unused_folders() == reader.folders(A)


def test_failed_write_publishes_no_tables(spark, tmp_path):
    store = Store(spark, tmp_path).publish({A: spark.range(1)})
    with pytest.raises(PySparkException):
        store.publish({A: spark.range(9), B: spark.range(1).selectExpr("1 / id AS id")})
    assert ids(Store(spark, tmp_path), A) == [0]
    assert not Store(spark, tmp_path).has(B)


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.publish({A: spark.range(1)})
    with pytest.raises(ConcurrentCommitError):
        second_writer.publish({A: spark.range(2)})
    assert ids(Store(spark, tmp_path), A) == [0]


def test_append_rejects_schema_mismatch(spark):
    store = Store(spark).create(A)
    assert store.read(A).dtypes == [("id", "bigint")] and ids(store, A) == []
    with pytest.raises(ValueError):
        store.publish(append={Table("a", fields(id="string")): spark.range(1)})


def test_missing_table_raises_on_read_and_copy(spark):
    with pytest.raises(FileNotFoundError):
        Store(spark).read(A)
    with pytest.raises(FileNotFoundError):
        Store(spark).copy([A])


def test_modifying_copy_leaves_original_unchanged(spark, tmp_path):
    original = Store(spark, tmp_path / "with space").publish({A: spark.range(1)})
    copy = original.copy([A]).publish(append={A: spark.range(1, 2)})
    assert (ids(Store(spark, original.location), A), ids(copy, A)) == ([0], [0, 1])


def test_folders_with_different_schemas_are_read_as_one_table(spark, tmp_path):
    folders = [str(tmp_path / name) for name in ("early", "late")]
    spark.sql("SELECT 1L AS id, '' AS capital, 5 AS unasked").write.parquet(folders[0])
    spark.sql("SELECT 'N1' AS region, 2L AS id").write.parquet(folders[1])
    target_table = Table(
        "asked", fields(id="bigint", capital="string", region="string", moneda="string")
    )
    assert_same_rows(
        read_folders(spark, target_table, folders),
        [(1, "", None, None), (2, None, "N1", None)],
    )


def test_created_tables_match_declared_types_and_non_null_counts(spark, awkward_tables):
    expected = []
    for table in (*SOURCE_TABLES, *STAR_TABLES):
        relation = (
            f"({load_definition('facts_with_parents')})"
            if table is FACTS
            else table.name
        )
        (counts,) = run_duckdb_query(
            f"SELECT count(COLUMNS(*)) FROM {relation}", awkward_tables
        )[1]
        expected += [
            (table.name, field.name, field.type, count)
            for field, count in zip(table.fields, counts)
        ]
    assert_same_rows(typed_table_create(spark, awkward_tables), expected)


def test_all_constraint_violations_are_reported(spark):
    child = Table(
        "child",
        (
            Field("id", "bigint"),
            Field("owner", "bigint", parent=A),
            Field("name", "string", max_length=2, required=True, unique=True),
            Field("rate", "decimal(5,2)"),
        ),
        key="id",
    )
    rows = [
        (1, 0, "ab", 999.99),
        (2, None, "", None),
        (2, 9, "abc", 1000.0),
        (None, 9, "ab", 1.0),
        (3, 0, None, 1.0),
    ]
    schema = "id bigint, owner bigint, name string, rate double"
    enforce_constraints(
        {A: spark.range(1), child: spark.createDataFrame(rows[:2], schema)}
    )
    with pytest.raises(ConstraintError) as exc_info:
        enforce_constraints(
            {A: spark.range(1), child: spark.createDataFrame(rows, schema)}
        )
    assert exc_info.value.violations == {
        "child.id is null": 1,
        "child.id repeats": 2,
        "child.owner has no parent": 2,
        "child.name is null": 1,
        "child.name repeats": 2,
        "child.name is out of bounds": 1,
        "child.rate is out of bounds": 1,
    }


def test_only_intermediates_created_within_job_are_released(spark):
    retained_df = materialize(spark.range(3))
    with releasing_intermediates(spark):
        released_files = materialize(retained_df).inputFiles()
    assert retained_df.count() == 3
    assert released_files and not any(
        filesystem.exists(spark, file) for file in released_files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, tmp_path):
    def mock_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )

    assert (
        Path(
            create_scratch_folder(
                mock_cluster_session({"spark.checkpoint.dir": str(tmp_path)}), "rows"
            )
        ).parent
        == tmp_path
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_cluster_session({}), "rows")
