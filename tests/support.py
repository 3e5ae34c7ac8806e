"""Helpers for comparing results with SQL definitions and manually computed expected rows."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from viatica.session import run_concurrently

# Lower the adaptive query execution (AQE) thresholds so kilobytes of test data trigger skew join handling.
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def sample_data_dir(scale_factor: str) -> str:
    """Return the directory of generated tables for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(frame: DataFrame) -> list[tuple]:
    return arrow_to_rows(frame.toArrow())


def run_duckdb_query(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; first differences: {mismatches[:2]}"
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:2]}"


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_duckdb_query(sql, data_dir)
    assert frame.columns == columns
    assert_same_rows(frame, expected)


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, sql: str, data_dirs: Sequence[str]
) -> list[DataFrame]:
    """Check a query against its SQL on several datasets concurrently, since tiny tables leave most cores idle."""

    def compare(data_dir: str) -> DataFrame:
        try:
            result_df = query(spark, data_dir)
            assert_matches_sql(result_df, sql, data_dir)
        except Exception as error:
            raise AssertionError(f"Failed on the tables in {data_dir}") from error
        return result_df

    return run_concurrently(
        spark, *(partial(compare, data_dir) for data_dir in data_dirs)
    )


def planned(frame: DataFrame) -> str:
    """Return the physical plan of a query that has not run yet."""
    return frame._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(frame: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _row_sort_key(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_keys,
        [f"{value + 0.0:.9g}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)
