"""Test that sketches and samples stay within their documented error bounds, compared with exact counts."""

from collections import Counter, defaultdict

import pytest

from tests.support import sample_data_dir, run_duckdb_query
from tests.writing import read_rows
from viatica.definitions import load_definition
from viatica.quality.coverage import approx_heavy_names, approx_source_overlap
from viatica.reports.discrepancy import approx_discrepancy_report
from viatica.reports.distribution import (
    approx_continent_quantiles,
    stratified_plot_sample,
)


@pytest.fixture(scope="module")
def sample_tables():
    """Use a dataset large enough that the sketches cannot retain every value."""
    return sample_data_dir("sf0.1")


def exact_points(data_dir):
    return run_duckdb_query(load_definition("sql_query_scan"), data_dir)[1]


def sorted_costs(rows):
    costs_by_continent = defaultdict(list)
    for _, _, continent, _, _, cost, *_ in rows:
        if continent is not None and cost is not None:
            costs_by_continent[continent].append(float(cost))
    return {continent: sorted(costs) for continent, costs in costs_by_continent.items()}


def test_overlap_estimates_are_within_five_percent(spark, any_tables):
    aliases = {
        row["nombre_origen"]: row["nombre_destino"]
        for row in read_rows(any_tables, "alias_paises")
    }
    names = {"paises": {row["nombre_pais"] for row in read_rows(any_tables, "paises")}}
    for table in ("costos_turisticos", "indice_big_mac"):
        names[table] = {
            aliases.get(row["pais"], row["pais"])
            for row in read_rows(any_tables, table)
        } - {None}
    overlaps = approx_source_overlap(spark, any_tables).collect()
    assert sorted(row[:2] for row in overlaps) == sorted(
        (a, b) for a in names for b in names if a < b
    )
    for row in overlaps:
        a, b = names[row.source_a], names[row.source_b]
        for estimate, exact_names in (
            (row.names_a, a),
            (row.names_b, b),
            (row.names_either, a | b),
        ):
            assert abs(estimate - len(exact_names)) <= 0.05 * len(exact_names)
        assert abs(row.names_both - len(a & b)) <= 0.05 * len(a | b)
        assert 0 <= row.names_both <= min(row.names_a, row.names_b)


def test_reports_all_heavy_hitters_and_excludes_infrequent_names(spark, any_tables):
    counts = Counter(
        row["pais"]
        for row in read_rows(any_tables, "costos_turisticos")
        if row["pais"] is not None
    )
    total = counts.total()
    heavy_hitters = approx_heavy_names(spark, any_tables).collect()
    assert {name for name, count in counts.items() if count > 0.001 * total} <= {
        row.pais for row in heavy_hitters
    }
    for name, estimate, n_total in heavy_hitters:
        assert n_total == total
        assert counts[name] >= 0.0005 * total >= abs(estimate - counts[name])
