"""Tests for row-level functions against hand-computed values."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from viatica.functions.cells import cell_violation, rejection_reason
from viatica.functions.missing import all_not_null, null_column_names, nan_to_null
from viatica.functions.numbers import (
    order_of_magnitude,
    log_scale,
    round_half_even,
    row_mean,
    row_sum,
    to_cents,
)
from viatica.functions.text import fold, safe_folder_name
from viatica.operators.columns import conform_to_schema, add_missing_columns
from viatica.tables import Field, fields


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, *rows):
        df = spark.createDataFrame(
            [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_mean_population_skips_nulls_and_rounds_half_to_even(evaluate):
    pairs = (2, 3), (3, 4), (7, None), (None, None), (-2, -3)
    assert evaluate(
        round_half_even(row_mean("a", "b")), "a bigint, b bigint", *pairs
    ) == [2, 4, 7, None, -2]


def test_row_sum_propagates_nulls(evaluate):
    assert evaluate(row_sum("a", "b"), "a int, b int", (1, 2), (1, None)) == [3, None]


def test_nan_is_missing_but_zero_and_empty_string_are_not(evaluate):
    assert evaluate(
        F.coalesce(nan_to_null("a"), F.lit(1.0)), "a double", float("nan"), 0.0
    ) == [1.0, 0.0]
    rows = ("", 0), (None, 0), (None, None)
    assert evaluate(all_not_null("a", "b"), "a string, b int", *rows) == [
        True,
        False,
        False,
    ]
    assert evaluate(null_column_names("a", "b"), "a string, b int", *rows) == [
        "",
        "a",
        "a,b",
    ]


def test_to_cents_rounds_the_decimal_representation_half_up(evaluate):
    base_prices = (0, -3, 123_456, 99_999_998)
    prices = [
        float(base + Decimal(n) / 2000) for base in base_prices for n in range(3990)
    ]
    assert evaluate(to_cents("a"), "a double", *prices) == [
        Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for price in prices
    ]
    invalid_prices = [99_999_999.995, -1e8, 1e300, float("inf"), float("nan"), None]
    assert evaluate(to_cents("a"), "a double", *invalid_prices) == [None] * len(
        invalid_prices
    )


def test_log_scale_and_order_of_magnitude(evaluate):
    assert evaluate(log_scale("a"), "a bigint", 1000, 0, -1) == [3.0, None, None]
    assert evaluate(
        order_of_magnitude(F.col("a")), "a bigint", 1, 999, 1000, 10**18 - 1
    ) == [0, 2, 3, 17]


@pytest.mark.parametrize(
    ("field", "verdicts"),
    [
        (
            Field("a", "bigint"),
            {
                "007": None,
                "7.0": "not_a_number",
                "7\n": "not_a_number",
                "9" * 19: "overflow",
            },
        ),
        (
            Field("a", "decimal(5,2)"),
            {"999.994": None, "999.995": "overflow", "": "not_a_number", None: None},
        ),
        (
            Field("a", "string", max_length=2),
            {"😀😀": None, "ab ": "too_long", None: None},
        ),
    ],
)
def test_cells_are_validated_as_raw_strings(evaluate, field, verdicts):
    assert evaluate(cell_violation(field), "a string", *verdicts) == list(
        verdicts.values()
    )


def test_rejection_reason_reports_the_first_invalid_column(evaluate):
    schema_fields = [Field("a", "bigint", required=True), Field("b", "bigint")]
    reasons = evaluate(
        rejection_reason(schema_fields),
        "a string, b string",
        ("1", None),
        (None, "x"),
        ("1", "x"),
    )
    assert reasons == [None, "a: null", "b: not_a_number"]


def test_fold_normalizes_only_case_accents_and_spaces(evaluate):
    assert evaluate(fold("a"), "a string", " PERÚ  del Sur ", "Perú", "\tØ", None) == [
        "peru del sur",
        "peru",
        "\tø",
        None,
    ]


def test_folder_names_are_path_safe_and_case_insensitively_unique(evaluate):
    names = evaluate(
        safe_folder_name(F.col("a")),
        "a string",
        "Sur",
        "SUR",
        "../Sur",
        "Súr",
        "none",
        None,
    )
    assert len({name.lower() for name in names}) == 6
    assert all(name.isascii() and "/" not in name for name in names)


def test_conforming_rounds_half_away_from_zero_and_adds_optional_columns(spark):
    df = spark.createDataFrame(
        [(1.005, 2.5), (-0.125, -2.5)], "price double, people double"
    )
    schema_fields = fields(people="bigint", price="decimal(10,2)", note="string")
    conformed_df = conform_to_schema(
        add_missing_columns(df, schema_fields), schema_fields
    )
    assert conformed_df.collect() == [
        (3, Decimal("1.01"), None),
        (-3, Decimal("-0.13"), None),
    ]
