"""Test data quality checks, audits and profiles on a small synthetic dataset against hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import assert_same_rows
from tests.writing import costs_json, write_tables
from viatica.plans.integrate import golden_country_record, integrate_sources
from viatica.quality import checks
from viatica.quality.integration import attribute_conflicts, fallback_lineage
from viatica.quality.warehouse import warehouse_integrity_audit
from viatica.reports.measures import cost_rollup, measure_correlations


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write inputs with chained aliases (Older -> Alpha -> Alfa), a self-alias (Beta) and an alias shadowing Cora."""
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        csv_envejecimiento=[
            (1, "7", "Alfa", None, None, None, "1.5", "999.994"),
            (2, "007", "Alfa", "", "c" * 50, None, None, "999.995"),
            (4, "7.0", "alfa", " ", "c" * 51, None, "1,5", None),
            (5, None, "", None, None, None, None, None),
        ],
        csv_poblacion=[
            (n, None, None, name, *[None] * 5)
            for n, name in enumerate(["Alpha", "", "", None, None])
        ],
        paises=[
            (1, "Alfa", "CapA", None, ""),
            (2, "Beta", None, None, None),
            (3, "Cora", None, None, None),
        ],
        indicadores_envejecimiento=[
            (1, 1, 50, None),
            (2, 1, 100, 10),
            (3, 2, None, 20),
            (4, 3, None, 30),
        ],
        indicadores_poblacion_costos=[(1, 1, 101, 1, 11, 1, 12)],
        costos_turisticos=[
            (
                "a",
                "Alfa",
                100,
                "DocA",
                "Norte",
                "N1",
                costs_json(1, 2, 3, 12),
                None,
                day(9),
            ),
            (
                "b",
                "Alpha",
                999,
                "DocA",
                "Norte",
                "",
                costs_json(5, None, 7, 0),
                day(1),
                day(1),
            ),
            (
                "c",
                "Older",
                5,
                "DocO",
                "Sur",
                "S1",
                costs_json(1, 1, 1, 1),
                day(5),
                day(5),
            ),
            (
                "d",
                "Beta",
                8,
                "DocB",
                "Sur",
                "S1",
                costs_json(2, 2, 2, 2),
                day(1),
                day(1),
            ),
            (
                "e",
                "Cora",
                9,
                "DocC",
                "Sur",
                "S2",
                costs_json(3, 3, 3, 3),
                day(1),
                day(1),
            ),
        ],
        indice_big_mac=[
            ("p", "Alpha", 4.0, day(1), day(1)),
            ("q", "Beta", 3.0, day(1), day(1)),
            ("r", "Beta", float("nan"), day(1), day(2)),
            ("s", "Kora", 2.0, day(1), day(1)),
        ],
        alias_paises=[
            ("Alpha", "Alfa"),
            ("Older", "Alpha"),
            ("Beta", "Beta"),
            ("Cora", "Coralia"),
            ("Kora", "Cora"),
        ],
        dim_pais=[
            (1, "Alfa", "A", "Norte", "N1"),
            (2, "Alfa", "", "Norte", None),
            (3, "Beta", "B", "Sur", "S1"),
        ],
        hechos_indicadores_pais=[
            (1, 1, 10, 5, 1, 2, 3, 4, 1),
            (2, 1, 10, 5, 1, 2, 3, 4, 1),
            (3, 2, 100, 5, 11, 2, 3, 4, 4),
            (4, 9, 1000, 5, 21, 2, 3, 4, 2),
            (5, None, 0, 6, None, 2, 3, 4, 9),
        ],
    )


def test_primary_key(spark, tables):
    expected = [
        (1, "duplicate", 7, 2),
        (2, "duplicate", 7, 2),
        (4, "not_integer", None, None),
        (5, "null", None, None),
    ]
    assert_same_rows(checks.check_primary_key(spark, tables), expected)


def test_unique_names(spark, tables):
    duplicates = {
        "csv_envejecimiento": "Alfa",
        "csv_poblacion": "",
        "indice_big_mac": "Beta",
        "dim_pais": "Alfa",
    }
    assert_same_rows(
        checks.check_unique(spark, tables),
        [(*duplicate, 2) for duplicate in duplicates.items()],
    )


def test_missing_values(spark, tables):
    counts_df = checks.check_not_null(spark, tables)
    assert counts_df.count() == 15
    assert_same_rows(
        counts_df.filter(
            "column_name IN ('id_pais', 'nombre_pais', 'capital', 'pais')"
        ).drop("source_table"),
        [
            ("id_pais", 4, 1, 0, True, False),
            ("nombre_pais", 4, 0, 1, True, True),
            ("capital", 4, 2, 1, False, True),
            ("pais", 5, 2, 2, False, True),
        ],
    )


def test_foreign_keys(spark, tables):
    csv_orphans = [("csv_poblacion", "Alpha", 1), ("csv_poblacion", "", 2)]
    document_orphans = [
        ("costos_turisticos", "Alpha", 1),
        ("costos_turisticos", "Coralia", 1),
    ]
    assert_same_rows(
        checks.check_foreign_key(spark, tables), csv_orphans + document_orphans
    )


def test_type_bounds(spark, tables):
    assert_same_rows(
        checks.check_type_bounds(spark, tables).drop("source_table"),
        [
            (2, "tasa_de_envejecimiento", "999.995", "overflow"),
            (4, "id_pais", "7.0", "not_a_number"),
            (4, "continente", "c" * 51, "too_long"),
            (4, "poblacion", "1,5", "not_a_number"),
        ],
    )


def test_aliases_are_resolved_exactly_once(spark, tables, many_partitions):
    records_df = integrate_sources(spark, tables).select(
        "nombre_pais", "costo_hospedaje_promedio", "precio_big_mac"
    )
    assert_same_rows(
        records_df, [("Alfa", 1.0, 4.0), ("Alfa", 5.0, 4.0), ("Beta", 2.0, 3.0)]
    )


def test_golden_records(spark, tables):
    assert_same_rows(
        golden_country_record(spark, tables),
        [
            (
                1,
                "Alfa",
                "CapA",
                "Norte",
                "",
                100,
                Decimal("10.00"),
                5.0,
                11.0,
                7.0,
                0.0,
                4.0,
                True,
            ),
            (
                2,
                "Beta",
                "DocB",
                "Sur",
                "S1",
                8,
                Decimal("20.00"),
                2.0,
                2.0,
                2.0,
                2.0,
                None,
                False,
            ),
            (
                3,
                "Cora",
                None,
                None,
                None,
                None,
                Decimal("30.00"),
                None,
                None,
                None,
                None,
                2.0,
                False,
            ),
        ],
    )


def test_lineage(spark, tables):
    assert_same_rows(
        fallback_lineage(spark, tables),
        [
            ("capital", 2, 1, 2),
            ("continente", 0, 3, 0),
            ("region", 2, 1, 1),
            ("poblacion", 2, 1, 1),
            ("costo_comida_promedio", 2, 1, 1),
            ("costo_entretenimiento_promedio", 3, 0, 1),
        ],
    )


def test_conflicts(spark, tables):
    assert_same_rows(
        attribute_conflicts(spark, tables),
        [
            ("Alfa", "capital", "CapA", 0, True, False),
            ("Alfa", "capital", "DocA", 2, False, True),
            ("Alfa", "region", "", 1, True, True),
            ("Alfa", "region", "N1", 1, False, False),
        ],
    )


def test_integrity(spark, tables):
    fact_violations = [
        (name, 5, 1)
        for name in ("null_key", "orphan_fact", "incomplete_fact", "repeated_fact")
    ]
    dimension_violations = [
        ("unused_dimension", 3, 1),
        ("incomplete_dimension", 3, 1),
        ("ambiguous_name", 3, 2),
    ]
    assert_same_rows(
        warehouse_integrity_audit(spark, tables), fact_violations + dimension_violations
    )


def test_correlations(spark, tables):
    # Costs 10, 10, 20, 30 against prices 1, 1, 4, 2. Their ranks are 1.5, 1.5, 3, 4 and 1.5, 1.5, 4, 3.
    price_correlations = ("precio_big_mac", 4, 20 / (275 * 6) ** 0.5, 3.5 / 4.5)
    expected = [
        ("log10_poblacion", 4, 1.0, 1.0),
        ("tasa_envejecimiento", 4, None, None),
        price_correlations,
    ]
    assert_same_rows(measure_correlations(spark, tables), expected)


def test_rollup(spark, tables):
    overall_metrics = (3, 1, 13 / 3, 2.0, 3.0, 4.0, 40 / 3, 2200 / 120)
    assert_same_rows(
        cost_rollup(spark, tables),
        [
            ("region", "Norte", "N1", 2, 1, 1.0, 2.0, 3.0, 4.0, 10.0, 10.0),
            ("region", "Norte", None, 1, 1, 11.0, 2.0, 3.0, 4.0, 20.0, 20.0),
            ("continent", "Norte", None, *overall_metrics),
            ("world", None, None, *overall_metrics),
        ],
    )
