"""Test that every query matches its SQL definition and uses scalable physical plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_query_matches_sql, planned
from viatica.cli import find_queries
from viatica.definitions import list_definition_names, load_definition

QUERIES = find_queries()

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition sorts (e.g. global windows).
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"
)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every intermediate DataFrame that a query writes to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(planned(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize("name", sorted(list_definition_names() & QUERIES.keys()))
def test_query_matches_sql_definition(spark, name, all_tables, written_plans):
    results = assert_query_matches_sql(
        spark, QUERIES[name], load_definition(name), all_tables
    )
    assert not any(
        map(UNSCALABLE_PLAN_PATTERN.search, [*written_plans, *map(planned, results)])
    )


def test_detects_unscalable_plans(spark):
    df = spark.range(9)
    assert UNSCALABLE_PLAN_PATTERN.search(
        planned(df.selectExpr("row_number() OVER (ORDER BY -id)"))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(planned(df.join(df.toDF("other"))))


def test_plan_prunes_columns_pushes_down_filters_and_parses_json_once(
    spark, sample_tables, written_plans
):
    plan = planned(QUERIES["integrate_sources"](spark, sample_tables)) + "".join(
        written_plans
    )
    assert "observado_en" not in plan and "costo_bajo_hospedaje" not in plan
    assert "IsNotNull(tasa_de_envejecimiento)" in plan
    assert plan.count("from_json(StructField(items") == 1


def test_cost_documents_are_shuffled_once(spark, sample_tables, many_partitions):
    plan_lines = planned(
        QUERIES["integrate_sources"](spark, sample_tables)
    ).splitlines()
    (scan_index,) = (
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "costos_diarios" in line
    )
    # The cost document scan is the plan's leftmost leaf, so all preceding lines are its ancestors.
    assert not any("Scan" in line for line in plan_lines[:scan_index])
    assert (
        sum("Exchange hashpartitioning" in line for line in plan_lines[:scan_index])
        == 1
    )
