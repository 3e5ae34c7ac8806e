"""Test that appends and reloads enforce the star schema's key constraints on non-empty targets."""

import pytest

from tests.support import assert_same_rows
from tests.writing import write_tables
from viatica.cli import main
from viatica.model import DIMENSION, FACTS
from viatica.operators.constraints import ConstraintError
from viatica.plans.archive import ARCHIVED_DIMENSION, UNARCHIVED_FACTS, append_load
from viatica.plans.star import ORPHAN_FACTS
from viatica.sources.store import Store
from viatica.steps.loading import append_sink, truncate_reload, typed_table_create


def write_star_schema(warehouse_dir, names_by_id, fact_keys):
    """Write a warehouse from an ``{id_pais: name}`` mapping and ``(id_hecho, id_pais)`` pairs."""
    dimension_rows = [
        (key, name, None, None, None) for key, name in names_by_id.items()
    ]
    return write_tables(
        warehouse_dir,
        dim_pais=dimension_rows,
        hechos_indicadores_pais=[(*keys, *[None] * 7) for keys in fact_keys],
    )


@pytest.fixture
def earlier(tmp_path):
    return write_star_schema(
        tmp_path / "earlier", {1: "Alfa", 2: "Unused"}, [(1, 1), (2, None)]
    )


@pytest.fixture
def later(tmp_path):
    """Write a warehouse where fact 3 is an orphan: its dimension row exists only in the earlier load."""
    return write_star_schema(tmp_path / "later", {1: "Beta"}, [(1, 1), (3, 2)])


def test_key_constraints_are_enforced_per_archived_load(
    spark, earlier, later, tmp_path
):
    archive_dir = str(tmp_path / "archive")
    append_sink(spark, earlier, archive_dir)
    facts_df = append_sink(spark, later, archive_dir).select(
        "load_number", "id_hecho", "id_pais"
    )
    assert_same_rows(facts_df, [(1, 1, 1), (1, 2, None), (2, 1, 1)])
    with pytest.raises(ConstraintError, match="id_hecho repeats"):
        append_load(Store(spark, later), Store(spark, archive_dir), load_number=1)

    store = Store(spark, archive_dir)
    assert store.version == 2
    names_df = store.read(ARCHIVED_DIMENSION).select("load_number", "nombre_pais")
    assert_same_rows(names_df, [(1, "Alfa"), (1, "Unused"), (2, "Beta")])
    assert_same_rows(
        store.read(UNARCHIVED_FACTS).select("id_hecho", "reason"),
        [(3, "id_pais: no parent")],
    )


def test_reload_overwrites_existing_rows_and_rejects_duplicate_keys(
    spark, earlier, later, tmp_path
):
    replica_dir = str(tmp_path / "replica")
    duplicates_dir = write_star_schema(
        tmp_path / "repeating", {1: "Cora"}, [(1, 1), (1, 1)]
    )
    truncate_reload(spark, earlier, replica_dir)
    assert_same_rows(
        truncate_reload(spark, later, replica_dir).select("id_hecho", "nombre_pais"),
        [(1, "Beta")],
    )
    for load in (truncate_reload, typed_table_create):
        with pytest.raises(ConstraintError):
            load(spark, duplicates_dir, replica_dir)
    store = Store(spark, replica_dir)
    assert [
        store.read(table).count() for table in (DIMENSION, FACTS, ORPHAN_FACTS)
    ] == [1, 1, 1]
    assert store.version == 2


def test_rollback_restores_archived_load_and_rejects_unknown_load(
    spark, earlier, later, tmp_path
):
    archive_args = ["--archive", str(tmp_path / "archive")]
    assert main(["archive", "--warehouse", earlier, *archive_args]) == 0
    assert main(["rollback", "--warehouse", later, *archive_args, "--load", "2"]) == 1
    assert Store(spark, later).version == 0
    assert main(["rollback", "--warehouse", later, *archive_args, "--load", "1"]) == 0
    for table in (DIMENSION, FACTS):
        assert_same_rows(
            Store(spark, later).read(table), Store(spark, earlier).read(table)
        )
