"""End-to-end tests of the CLI commands on the golden dataset."""

import csv
import json
import shutil

import pytest

from tests import golden
from tests.support import assert_same_rows, sample_data_dir
from viatica.cli import main
from viatica.model import AGEING, COLLECTIONS, COST_INDICATORS, COUNTRIES, JSON_LINES
from viatica.plans import star
from viatica.plans.analyze import FACT_FLAGS
from viatica.plans.incremental import read_current_records
from viatica.sources.documents import export_quarantine_table
from viatica.sources.store import Store
from viatica.streaming import enrichment, pairing, upserts

# Synthetic malformed JSON that simulates an interrupted export.
TRUNCATED_LINE = '{"capital": "Cap'


def run(*args):
    return main([str(arg) for arg in args])


def write_exports(export_dir, prices=golden.BIG_MAC_PRICES):
    fields = (
        "país",
        "población",
        "capital",
        "continente",
        "región",
        "costos_diarios_estimados_en_dólares",
    )
    exports = {
        "costos_turisticos": [
            dict(zip(fields, (*row[:-1], json.loads(row[-1]))))
            for row in golden.COST_DOCUMENTS
        ],
        "indice_big_mac": [
            {"país": name, "precio_big_mac_usd": price}
            for name, price in prices.items()
        ],
    }
    for collection, documents in exports.items():
        (export_dir / f"{collection}.jsonl").write_text(
            "\n".join([*map(json.dumps, documents), TRUNCATED_LINE])
        )
    (export_dir / "aliases.csv").write_text(
        "\n".join(map(",".join, [("from", "to"), *golden.ALIASES])), encoding="utf-8"
    )


def test_run_builds_reports_from_raw_files_and_picks_up_export_changes(
    spark, golden_files, tmp_path
):
    file_args = (
        "--ageing-csv",
        golden_files.ageing_csv,
        "--cost-csv",
        golden_files.cost_csv,
    )
    file_args += (
        "--cost-export",
        tmp_path / "costos_turisticos.jsonl",
        "--aliases-csv",
        tmp_path / "aliases.csv",
    )
    command = (
        "run",
        *file_args,
        "--big-mac-export",
        tmp_path / "indice_big_mac.jsonl",
        "--output",
        tmp_path / "out",
    )
    write_exports(tmp_path)
    assert run(*command) == 0
    assert_same_rows(
        Store(spark, tmp_path / "out/reports").read(FACT_FLAGS), golden.FLAGGED_FACTS
    )
    quarantine = Store(spark, tmp_path / "out/warehouse/quarantine")
    assert [
        quarantine.read(export_quarantine_table(collection)).first().texto
        for collection in COLLECTIONS
    ] == [TRUNCATED_LINE] * 2

    write_exports(tmp_path, {"Cora": 2.0})
    assert run(*command) == 0
    assert_same_rows(
        Store(spark, tmp_path / "out/reports").read(FACT_FLAGS).select("nombre_pais"),
        [("Cora",)],
    )


def test_restarted_refresh_picks_up_source_changes(
    spark, golden_files, tmp_path, monkeypatch
):
    file_args = (
        "--ageing-csv",
        golden_files.ageing_csv,
        "--cost-csv",
        golden_files.cost_csv,
    )
    assert run("seed", *file_args, "--output", tmp_path / "sources") == 0
    document_args = (
        "--document-format",
        "json",
        "--document-option",
        f"path={tmp_path}/{{collection}}.jsonl",
    )
    source_args = (
        "--sources",
        tmp_path / "sources",
        *document_args,
        "--aliases-csv",
        tmp_path / "aliases.csv",
    )
    command = (
        "refresh",
        *source_args,
        "--warehouse",
        tmp_path / "warehouse",
        "--work",
        tmp_path / "work",
    )
    write_exports(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(star, "facts_of", lambda *args: 1 / 0)
        run(*command)
    write_exports(tmp_path, {"Cora": 2.0})
    assert run(*command) == 0
    assert_same_rows(
        star.read_star(Store(spark, tmp_path / "warehouse")).select("nombre_pais"),
        [("Cora",)],
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("continent_mart_export", "daily_costs"),
        ("collapse_dimension_variants", "hechos_indicadores_pais"),
        ("dedupe_cost_documents", "costos_turisticos"),
        ("dimension_upsert_stable_keys", "dim_pais"),
        ("completeness_drop_audit", "dropped_records"),
        ("csv_file_gate", "staged_costs"),
    ],
)
def test_query_command_persists_job_tables(spark, tmp_path, name, table):
    assert run("query", name, sample_data_dir("sf0.001"), "--output", tmp_path) == 0
    for subdir in (table, "results"):
        assert not spark.read.parquet(
            str(tmp_path / subdir), recursiveFileLookup=True
        ).isEmpty()


def test_run_query_increment_and_deliver_commands(spark, golden_files, tmp_path):
    file_args = (
        "--ageing-csv",
        golden_files.ageing_csv,
        "--cost-csv",
        golden_files.cost_csv,
    )
    assert (
        run(
            "run",
            *file_args,
            "--documents",
            golden_files.documents,
            "--output",
            tmp_path,
        )
        == 0
    )

    csv_output_args = "--output", tmp_path / "labels", "--format", "csv"
    assert (
        run("query", "median_quadrant_filter", tmp_path / "warehouse", *csv_output_args)
        == 0
    )
    csv_parts = [
        file.read_text().splitlines() for file in (tmp_path / "labels").glob("*.csv")
    ]
    assert [
        row["nombre_pais"] for lines in csv_parts for row in csv.DictReader(lines)
    ] == ["Cora"]

    source_args = ("--sources", tmp_path / "sources")
    document_args = ("--documents", golden_files.documents)
    assert (
        run(
            "increment",
            *source_args,
            *document_args,
            "--output",
            tmp_path / "records",
            "--compact",
        )
        == 0
    )
    assert read_current_records(Store(spark, tmp_path / "records")).count() == 4

    (tmp_path / "later.csv").write_text("header,,,,,,\n1,Zeta,CapZ,,,,3.5\n")
    new_file_args = (
        "--ageing-csv",
        tmp_path / "later.csv",
        "--cost-csv",
        golden_files.cost_csv,
    )
    for _ in range(2):
        assert run("deliver", *source_args, *new_file_args) == 0
    store = Store(spark, tmp_path / "sources")
    assert [
        store.read(table).count() for table in (COUNTRIES, AGEING, COST_INDICATORS)
    ] == [8, 8, 13]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("documents", upserts.CURRENT_DOCUMENTS.table),
        ("prices", upserts.CURRENT_PRICES.table),
        ("weeks", upserts.WEEKLY_TOTALS.table),
        ("pairs", pairing.COST_PRICE_PAIRS),
        ("records", enrichment.STREAMED_RECORDS),
        ("alerts", enrichment.COST_ALERTS),
    ],
)
def test_each_stream_processes_its_landing_directory(spark, tmp_path, name, table):
    data_dir = sample_data_dir("sf0.001")
    for source in (*COLLECTIONS, JSON_LINES):
        (tmp_path / source.name).mkdir()
    for collection in COLLECTIONS:
        shutil.copy(f"{data_dir}/{collection.name}.parquet", tmp_path / collection.name)
    (tmp_path / JSON_LINES.name / "export").write_text('export\t1\t{"_id": "a"}\n')
    assert (
        run(
            "stream",
            name,
            "--landing",
            tmp_path,
            "--tables",
            data_dir,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert not Store(spark, tmp_path / "out").read(table).isEmpty()


def test_job_with_invalid_input_fails_without_writing(spark, empty_tables, tmp_path):
    assert (
        run("refresh", "--sources", empty_tables, "--warehouse", tmp_path / "warehouse")
        == 1
    )
    assert (
        run(
            "analyze",
            "--warehouse",
            tmp_path / "warehouse",
            "--output",
            tmp_path / "reports",
        )
        == 1
    )
    assert (
        run(
            "seed",
            "--ageing-csv",
            tmp_path / "none",
            "--cost-csv",
            tmp_path / "none",
            "--output",
            tmp_path,
        )
        == 1
    )
    assert not list(tmp_path.iterdir())


def test_list_command_prints_query_descriptions(capsys):
    assert run("list") == 0
    assert "box_outliers: The facts whose daily cost" in capsys.readouterr().out
