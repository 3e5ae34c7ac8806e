"""Strict loading of raw CSV lines, with either line-level or file-level rejection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.functions.cells import rejection_reason
from viatica.model import (
    COST_FILE,
    CSV_LINES,
    LINE_FIELDS,
    POSITION_COLUMNS,
    POSITION_FIELDS,
)
from viatica.operators.columns import union_all
from viatica.operators.joins import skew_join
from viatica.scratch import materialize
from viatica.sizing import repartition_small_input
from viatica.sources.csv_grammar import split_csv_fields
from viatica.sources.store import Store
from viatica.tables import Field, Table

STAGED_COSTS = Table("staged_costs", (*POSITION_FIELDS, *COST_FILE.fields))
BAD_COST_LINES = Table("bad_cost_lines", (*LINE_FIELDS, Field("status", "string")))


def parse_csv_lines(lines: DataFrame, schema: Table) -> DataFrame:
    """Parse each non-header line, cast its fields to ``schema`` by position, and add a ``status``.

    The status is 'malformed' for a wrong field count or invalid quoting, 'bad_value' for a
    value that fails field validation, and otherwise 'ok'. Values are null unless the status is 'ok'.
    """
    status = (
        F.when(F.isnotnull("flaw"), "malformed")
        .when(F.isnotnull(rejection_reason(schema.fields)), "bad_value")
        .otherwise("ok")
    )
    cast_exprs = [
        f"if(status = 'ok', try_cast({field.name} AS {field.type}), NULL) AS {field.name}"
        for field in schema.fields
    ]
    parsed = split_csv_fields(
        repartition_small_input(lines.filter("num_linea != 1")), schema.columns
    )
    return parsed.withColumn("status", status).selectExpr(
        *POSITION_COLUMNS, "texto", "status", *cast_exprs
    )


def load_cost_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Stage valid cost file lines and quarantine invalid ones with their raw text.

    Returns every data line's position, status and values, read back from the two output tables.
    """
    store.commit(
        store.stage_split(
            parse_csv_lines(lines, COST_FILE),
            "status = 'ok'",
            STAGED_COSTS,
            BAD_COST_LINES,
        )
    )
    written_lines = union_all(
        [
            store.read(STAGED_COSTS).withColumn("status", F.lit("ok")),
            store.read(BAD_COST_LINES),
        ]
    )
    return written_lines.select(*POSITION_COLUMNS, "status", *COST_FILE.columns)


def load_whole_cost_files(lines: DataFrame, store: Store) -> DataFrame:
    """Stage only the cost files with no invalid lines, and return a load summary for every file."""
    parsed = materialize(parse_csv_lines(lines, COST_FILE).drop("texto"))
    headers = lines.filter("num_linea = 1").select(*POSITION_COLUMNS)
    validation_results = materialize(
        union_all([parsed.select(*POSITION_COLUMNS, "status"), headers])
        .groupBy("archivo")
        .agg(
            F.expr("count(status) AS n_lines"),
            F.expr("count_if(status != 'ok') AS n_bad"),
            F.expr("min(num_linea) FILTER (WHERE status != 'ok') AS first_bad_line"),
        )
        .withColumn("accepted", F.expr("n_bad = 0"))
    )
    store.publish(
        {
            STAGED_COSTS: skew_join(
                parsed, validation_results.filter("accepted"), ["archivo"], "left_semi"
            )
        }
    )
    loaded_counts = (
        store.read(STAGED_COSTS)
        .groupBy("archivo")
        .agg(F.count("*").alias("rows_loaded"))
    )
    return validation_results.join(loaded_counts, "archivo", "left").fillna(
        {"rows_loaded": 0}
    )


def csv_file_gate(
    spark: SparkSession, location: str, output_location: str | None = None
) -> DataFrame:
    """Load or reject each stored raw cost file as a whole, reporting each rejected file's first invalid line."""
    return load_whole_cost_files(
        Store(spark, location).read(CSV_LINES), Store(spark, output_location)
    )
