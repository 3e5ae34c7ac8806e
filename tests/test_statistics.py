"""Test quantiles and box plots against hand-computed values and exact fractions."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from statistics import median

import numpy as np
import pytest

from tests.support import assert_same_rows, get_executed_plan, run_duckdb_query
from viatica.definitions import load_definition
from viatica.operators.boxplot import box_summary
from viatica.operators.quantiles import (
    compute_column_medians,
    compute_column_quantiles,
    build_histogram,
    compute_global_quantiles,
    compute_quantiles,
    rank_values,
)
from viatica.reports.distribution import (
    CONTINENT_KEY,
    build_cost_histogram,
    iterative_outlier_trim,
    read_points_with_continent_and_cost,
)

QUANTILES = {
    "lowest": 0,
    "tiny": 0.001,
    "q1": 0.25,
    "median": 0.5,
    "p85": 0.85,
    "highest": 1,
}


def make_histogram_df(spark, values, value_type="decimal(10,2)"):
    rows = [
        ("all", Decimal(value) if value_type != "double" else value) for value in values
    ]
    return build_histogram(
        spark.createDataFrame(rows, f"g string, x {value_type}"), ["g"], "x"
    )


def exact_quantile(sorted_values, p):
    position = Fraction(p) * (len(sorted_values) - 1)
    low = Fraction(sorted_values[math.floor(position)])
    high = Fraction(sorted_values[math.ceil(position)])
    return low + position % 1 * (high - low)


def test_decimal_quantiles_are_exact(spark):
    quantiles_df = compute_quantiles(
        make_histogram_df(spark, ["10", "20", "30", "100.01"]),
        ["g"],
        {"median": 0.5, "p85": 0.85},
    )
    assert quantiles_df.collect() == [("all", 4, Decimal("25"), Decimal("68.5055"))]


@pytest.mark.parametrize(
    "draw",
    [
        pytest.param(
            lambda rng: rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300),
            id="all magnitudes",
        ),
        pytest.param(lambda rng: 1e12 + rng.randrange(1000), id="crowded"),
        pytest.param(
            lambda rng: rng.choice([0.0, -0.0, 5.0, rng.gauss(0, 1)]), id="tied"
        ),
    ],
)
def test_quantiles_match_numpy(spark, many_partitions, draw):
    rng = random.Random(1)
    values = [draw(rng) for _ in range(2002)]
    actual = compute_quantiles(
        make_histogram_df(spark, [*values, None, float("nan")], "double"),
        ["g"],
        QUANTILES,
    ).first()
    assert actual.n == len(values)
    assert list(actual)[2:] == pytest.approx(
        np.quantile(values, list(QUANTILES.values())), rel=1e-12
    )


def test_values_are_ranked_across_buckets(spark):
    ranked_df = rank_values(
        make_histogram_df(spark, [-500.0, 1000.0, 1000.0, 1000.01, 9e9], "double"),
        ["g"],
    )
    assert_same_rows(
        ranked_df.select("value", "n_below", "n"),
        [(-500.0, 0, 5), (1000.0, 1, 5), (1000.01, 3, 5), (9e9, 4, 5)],
    )


def test_median_types_are_consistent_across_group_sizes(spark):
    for size in (5000, 5001):
        df = spark.range(size).selectExpr(
            "0 AS g", "9007199254740993 AS whole", "0.5D AS fraction"
        )
        (actual,) = compute_column_medians(
            df, ["g"], {"x": "whole", "y": "fraction"}
        ).collect()
        assert (actual.x, type(actual.x), actual.y, type(actual.y)) == (
            9007199254740993,
            Decimal,
            0.5,
            float,
        )


def test_medians_match_python_for_small_and_large_groups(spark):
    rng = random.Random(2)
    groups = {
        size: [Decimal(rng.randrange(-50, 900)) / 100 for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 200)
    }
    rows = [
        (size, value, -value) for size, values in groups.items() for value in values
    ]
    rows_with_nulls = [(1, Decimal(7), None), (None, Decimal(7), Decimal(7))]
    df = spark.createDataFrame(
        rows + rows_with_nulls, "g int, a decimal(10,2), b decimal(13,2)"
    )
    expected = [
        (size, size, median(values), -median(values)) for size, values in groups.items()
    ]
    assert (
        sorted(compute_column_medians(df, ["g"], {"x": "a", "y": "b"}).collect())
        == expected
    )


def test_global_quantiles_skip_nulls_per_column(spark):
    df = spark.createDataFrame(
        [(1.0, None, None), (3.0, 8.0, None)], "a double, b double, c double"
    )
    medians = compute_global_quantiles(df, {name: (name, 0.5) for name in "abc"})
    assert df.select(*medians.values()).first() == (2.0, 8.0, None)


def test_quantile_outside_unit_interval_raises(spark):
    with pytest.raises(ValueError):
        compute_quantiles(make_histogram_df(spark, ["1"]), ["g"], {"percent": 85})


@pytest.mark.parametrize(
    ("values", "box"),
    [
        pytest.param([1, 2, 3, 4, 100], (2, 3, 4, 1, 4, 1), id="an outlier"),
        pytest.param(
            [1, 1, 1, 101],
            (1, 1, 26, 1, 26, 1),
            id="a whisker never ends inside the box",
        ),
        pytest.param(
            [1, 2, 3, 4, 7], (2, 3, 4, 1, 7, 0), id="a value on the fence is inside"
        ),
    ],
)
def test_box_summary(spark, values, box):
    summary_df = box_summary(make_histogram_df(spark, values), ["g"])
    assert (
        summary_df.select(
            "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"
        ).first()
        == box
    )


def test_statistics_scan_each_star_schema_table_once(spark, sample_tables):
    points_df = read_points_with_continent_and_cost(spark, sample_tables)
    summary_df = box_summary(build_cost_histogram(points_df), CONTINENT_KEY)
    medians_df = compute_column_quantiles(
        points_df, CONTINENT_KEY, ["poblacion", "precio_big_mac"], {"median": 0.5}
    )
    assert [
        get_executed_plan(df).count("FileScan") for df in (summary_df, medians_df)
    ] == [2, 2]


def test_iterative_outlier_trim_matches_python_reference(spark, any_tables):
    costs = defaultdict(list)
    for continent, cost in run_duckdb_query(
        f"SELECT continente, cost FROM ({load_definition('placed_facts')})", any_tables
    )[1]:
        costs[continent].append(cost)
    expected = []
    for continent, values in costs.items():
        remaining, iterations = sorted(values), 0
        while True:
            q1, q3 = exact_quantile(remaining, 0.25), exact_quantile(remaining, 0.75)
            inliers = [
                value
                for value in remaining
                if q1 - 3 * (q3 - q1) / 2 <= Fraction(value) <= q3 + 3 * (q3 - q1) / 2
            ]
            if inliers == remaining:
                break
            remaining, iterations = inliers, iterations + 1
        expected.append(
            (
                continent,
                iterations,
                len(remaining),
                len(values) - len(remaining),
                remaining[0],
                remaining[-1],
                float(exact_quantile(remaining, 0.5)),
            )
        )
    assert_same_rows(iterative_outlier_trim(spark, any_tables), expected)
