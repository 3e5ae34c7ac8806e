"""Tests for the batch jobs on the golden dataset: outputs, failure recovery and idempotent reruns."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import golden
from tests.support import assert_same_rows, collect_rows
from viatica.model import (
    AGEING,
    AGEING_FILE,
    COST_DOCUMENTS,
    COST_FILE,
    COST_INDICATORS,
    COUNTRIES,
    DIMENSION,
    FACTS,
    STAR_TABLES,
)
from viatica.operators.constraints import ConstraintError
from viatica.plans import analyze, end_to_end, incremental, maintenance, mart
from viatica.plans.deliveries import (
    UNMERGED_COUNTRIES,
    append_cost_delivery,
    merge_country_delivery,
    quarantine_table,
)
from viatica.plans.integrate import Sources, integrate
from viatica.plans.seed import InvalidFileError, SeedRefused, seed, seed_unbroken_files
from viatica.plans.star import read_star
from viatica.quality.integration import completeness_drop_audit
from viatica.reports.daily_cost import read_points
from viatica.sources.files import read_stored_delivery
from viatica.sources.store import Store

# Synthetic lines to append to the golden ageing file. Each violates one validation rule.
BAD_AGEING_LINES = (
    "007,Hoya,,,,,1\n8,Alfa,,,,,1\n9,Isla,,,,,1000\n,Jara,,,,,1\n10,Kea\n"
)


@pytest.fixture(scope="module")
def seeded(spark, golden_files, tmp_path_factory):
    return seed(
        spark,
        golden_files.ageing_csv,
        golden_files.cost_csv,
        str(tmp_path_factory.mktemp("sources")),
    )


@pytest.fixture(scope="module")
def sources(spark, seeded, golden_files):
    return Sources.read(spark, seeded.location, golden_files.documents)


def with_price(sources, country_name, price):
    price_col = F.when(F.col("pais") == country_name, price).otherwise(
        F.col("precio_big_mac_usd")
    )
    return replace(
        sources,
        big_mac_documents=sources.big_mac_documents.withColumn(
            "precio_big_mac_usd", price_col
        ),
    )


def test_run_interrupted_after_seeding_resumes_and_writes_golden_reports(
    spark, golden_files, tmp_path, monkeypatch, many_partitions
):
    def run_pipeline():
        return end_to_end.run_all(
            spark,
            golden_files.ageing_csv,
            golden_files.cost_csv,
            golden_files.documents,
            str(tmp_path),
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(end_to_end, "refresh", lambda *args, **kwargs: 1 / 0)
        run_pipeline()
    assert_same_rows(run_pipeline(), golden.FLAGGED_FACTS)
    assert Store(spark, tmp_path / "sources").version == 1

    report_store = Store(spark, tmp_path / "reports")
    assert set(
        collect_rows(
            report_store.read(analyze.COST_DISCREPANCY).select(
                "median_cost", "median_big_mac"
            )
        )
    ) == {(85.0, 4.5)}
    assert set(
        collect_rows(report_store.read(analyze.POPULATION_COST).select("cost_p85"))
    ) == {(155.0055,)}
    assert_same_rows(
        report_store.read(analyze.CONTINENT_BOX_STATS),
        [
            ("Sur", 1, 2, 125.0025, 150.005, 175.0075, 100.0, 200.01, 0),
            ("Norte", 2, 2, 47.5, 55.0, 62.5, 40.0, 70.0, 0),
        ],
    )


def test_seed_quarantines_invalid_rows_or_fails_in_strict_mode(
    spark, golden_files, tmp_path
):
    (tmp_path / "ageing.csv").write_text(
        golden.AGEING_CSV + BAD_AGEING_LINES, encoding="utf-8"
    )
    paths = str(tmp_path / "ageing.csv"), golden_files.cost_csv, str(tmp_path / "out")
    with pytest.raises(ConstraintError):
        seed(spark, *paths, strict=True)
    assert not (tmp_path / "out").exists()

    store = seed(spark, *paths)
    assert [
        store.read(table).count() for table in (COUNTRIES, AGEING, COST_INDICATORS)
    ] == [7, 7, 6]
    assert dict(
        store.read(quarantine_table(AGEING_FILE))
        .select("num_linea", "reason")
        .collect()
    ) == {
        9: "id_pais: repeated",
        10: "nombre_pais: repeated",
        11: "tasa_de_envejecimiento: overflow",
        12: "id_pais: null",
        13: "wrong number of cells",
    }
    assert store.read(quarantine_table(COST_FILE)).select(
        "pais", "reason"
    ).collect() == [("Zeta", "unknown country")]

    (tmp_path / "ageing.csv").write_text(
        "\n".join(golden.AGEING_CSV.splitlines()[:3]), encoding="utf-8"
    )
    assert seed(spark, *paths, strict=True).read(COUNTRIES).count() == 2


@pytest.mark.parametrize(
    "line", ['8,Al"fa,,,,,5', '8,"Be"ta,,,,,5', '8,Kora,,,,,"5', ""]
)
def test_strict_seed_fails_on_malformed_csv(spark, golden_files, tmp_path, line):
    (tmp_path / "ageing.csv").write_text(
        f"{golden.AGEING_CSV}{line}\n", encoding="utf-8"
    )
    with pytest.raises(ConstraintError):
        seed(
            spark,
            str(tmp_path / "ageing.csv"),
            golden_files.cost_csv,
            str(tmp_path / "out"),
            strict=True,
        )


def test_seed_fails_until_malformed_cost_file_is_excluded(
    spark, golden_files, tmp_path
):
    (tmp_path / "costs").mkdir()
    (tmp_path / "costs" / "a.csv").write_text(
        'header\nx,Sur,Gala,1,1,1,1,1\nx,Sur,"Gala,1,1,1,1,1\n'
    )
    (tmp_path / "costs" / "b.csv").write_text(golden.COST_CSV, encoding="utf-8")
    paths = golden_files.ageing_csv, str(tmp_path / "costs"), str(tmp_path / "out")
    with pytest.raises(InvalidFileError, match=r"Line 3 of .*/a.csv"):
        seed(spark, *paths, broken_cost_files="stop")
    failed_run_store = Store(spark, tmp_path / "out")
    assert not failed_run_store.has(COST_INDICATORS)
    assert failed_run_store.read(quarantine_table(COST_FILE)).select(
        "texto"
    ).collect() == [('x,Sur,"Gala,1,1,1,1,1',)]

    loaded_df = seed_unbroken_files(spark, *paths).select(
        "id_registro", "id_pais", "num_linea", "attempt"
    )
    assert_same_rows(loaded_df, [(n, n, n + 1, 2) for n in range(1, 7)])
    store = Store(spark, tmp_path / "out")
    assert [
        store.read(table).count() for table in (COUNTRIES, AGEING, COST_INDICATORS)
    ] == [7, 7, 6]


def test_swapped_files_do_not_empty_the_source_tables(spark, seeded, golden_files):
    with pytest.raises(SeedRefused):
        seed(spark, golden_files.cost_csv, golden_files.ageing_csv, seeded.location)
    assert Store(spark, seeded.location).version == 1


def test_incremental_loads_write_only_affected_countries_and_match_a_full_load(
    spark, sources
):
    late_price_df = spark.createDataFrame(
        [("late", "Belta", 9.0, None, datetime(2024, 2, 1))],
        sources.big_mac_documents.schema,
    )
    sources = replace(
        sources, big_mac_documents=sources.big_mac_documents.union(late_price_df)
    )
    store = Store(spark)
    for cutoff in (datetime(2024, 1, 3), datetime(2024, 1, 20), None, None):
        incremental.load_increment(sources, store, cutoff)
    current_df = incremental.read_current_records(store)
    assert store.version == 3 and store.read(incremental.RECORDS).count() == 6
    assert_same_rows(current_df.drop("load_number"), integrate(sources))
    assert dict(current_df.select("nombre_pais", "load_number").collect()) == {
        "Alfa": 1,
        "Bélta": 3,
        "Cora": 2,
        "Gala": 2,
    }

    incremental.compact_records(store)
    assert_same_rows(store.read(incremental.RECORDS), current_df)


def test_delivery_append_is_idempotent_and_row_counts_reconcile(spark, awkward_tables):
    input_store = Store(spark, awkward_tables)
    store = input_store.copy([COUNTRIES, COST_INDICATORS])
    delivery_df = read_stored_delivery(input_store, COST_FILE)
    for _ in range(2):
        append_cost_delivery(delivery_df, store, delivery_id="march")
    appended_count = (
        store.read(COST_INDICATORS).count() - input_store.read(COST_INDICATORS).count()
    )
    assert (
        0
        < appended_count
        == delivery_df.count() - store.read(quarantine_table(COST_FILE)).count()
    )


def test_country_merge_is_idempotent(spark, awkward_tables):
    input_store = Store(spark, awkward_tables)
    store = input_store.copy([COUNTRIES])
    delivery_df = read_stored_delivery(input_store, AGEING_FILE)
    first_run_df, second_run_df = (
        merge_country_delivery(delivery_df, store) for _ in range(2)
    )
    assert {"inserted", "updated"} <= {row.action for row in first_run_df.collect()}
    assert_same_rows(
        second_run_df, first_run_df.withColumn("action", F.lit("unchanged"))
    )
    assert not store.read(UNMERGED_COUNTRIES).isEmpty()
    assert not store.has(quarantine_table(AGEING_FILE))


def test_dimension_merge_is_idempotent(spark, awkward_tables):
    store = Store(spark, awkward_tables).copy([DIMENSION])
    records_df = integrate(Sources.read(spark, awkward_tables))
    first_run_df, second_run_df = (
        maintenance.merge_dimension(records_df, store) for _ in range(2)
    )
    assert not first_run_df.filter("status = 'new'").isEmpty()
    assert_same_rows(second_run_df, first_run_df.replace("new", "kept", "status"))


def test_repairs_are_idempotent(spark, awkward_tables, tmp_path):
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")
    for repair in (
        maintenance.collapse_dimension_variants,
        maintenance.dedupe_cost_documents,
    ):
        repair(spark, awkward_tables, first_output)
        repair(spark, first_output, second_output)
    for table in (DIMENSION, FACTS, COST_DOCUMENTS):
        assert (
            0
            < Store(spark, first_output).read(table).count()
            < Store(spark, awkward_tables).read(table).count()
        )
        assert_same_rows(
            Store(spark, second_output).read(table),
            Store(spark, first_output).read(table),
        )


def test_reexporting_a_continent_overwrites_only_its_partition(
    spark, awkward_tables, tmp_path
):
    points_df = read_points(spark, awkward_tables)
    output_path = str(tmp_path)
    partition_path = mart.get_continent_path(spark, output_path, "Ástra")

    def list_other_partition_files():
        return {
            file
            for file in tmp_path.glob("daily_costs/*/*")
            if str(file.parent) != partition_path
        }

    mart.export_all(points_df, output_path)
    files_before = list_other_partition_files()
    subset_df = points_df.filter("id_hecho > 700 AND continente = 'Ástra'")
    mart.export_continent(subset_df, output_path, "Ástra")
    assert list_other_partition_files() == files_before != set()
    assert_same_rows(spark.read.parquet(partition_path), subset_df)
    other_continents_df = points_df.filter("continente IS DISTINCT FROM 'Ástra'")
    assert (
        spark.read.parquet(f"{output_path}/daily_costs").count()
        == other_continents_df.count() + subset_df.count()
        < points_df.count()
    )
    (backup_path,) = tmp_path.glob("_replaced/*/*")
    assert_same_rows(
        spark.read.parquet(str(backup_path)), points_df.filter("continente = 'Ástra'")
    )

    mart.export_all(subset_df, output_path)
    assert not list_other_partition_files()
