"""Initial load of the ageing and cost CSV files into the three normalized source tables."""

from __future__ import annotations

import logging
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica import filesystem
from viatica.model import (
    AGEING,
    AGEING_FILE,
    COST_FILE,
    COST_INDICATORS,
    COUNTRIES,
    POSITION_COLUMNS,
    POSITION_FIELDS,
    SOURCE_TABLES,
)
from viatica.operators.columns import union_with_source
from viatica.operators.constraints import ConstraintError, enforce_constraints
from viatica.operators.joins import attach_summary, skew_join
from viatica.operators.ordering import add_row_numbers_by_line
from viatica.plans.deliveries import (
    UNKNOWN_COUNTRY,
    accepted,
    to_indicator_rows,
    quarantine_table,
    rejected,
    resolve_countries,
    validate_delivery,
)
from viatica.plans.integrate import join_indicators
from viatica.scratch import materialize, releasing_intermediates
from viatica.session import run_concurrently
from viatica.sources.files import read_csv_delivery
from viatica.sources.store import Store
from viatica.tables import Table

log = logging.getLogger(__name__)

# The seeded cost indicators with their source file and line. Shares data files with COST_INDICATORS.
SEEDED_COST_LINES = Table(
    "seeded_cost_lines", (*COST_INDICATORS.fields, *POSITION_FIELDS)
)


class SeedRefused(RuntimeError):
    """The input was rejected and the source tables were left unchanged."""


class InvalidFileError(SeedRefused):
    """A cost file contains a malformed line or an invalid value."""


def seed(
    spark: SparkSession,
    ageing_csv: str,
    cost_csv: str,
    output: str,
    strict: bool = False,
    multiline: bool = False,
    broken_cost_files: Literal["load", "stop", "withdraw"] = "load",
) -> Store:
    """Load both CSV inputs into ``output``, overwriting any existing source tables.

    Rows that are invalid, duplicate a country or reference an unknown one are quarantined with a reason.
    With ``strict``, any rejection but an unknown country raises ConstraintError before ``output`` is modified.
    An input with no valid countries never overwrites existing tables: it raises SeedRefused.

    ``broken_cost_files`` sets how to handle a cost file with an invalid line: 'load' keeps its valid lines,
    'withdraw' rejects the whole file, and 'stop' writes only the quarantine and raises InvalidFileError.

    All tables are committed in one version, so readers never see a partial load. Rerunning with
    the same files and options against the same ``output`` is a no-op.
    """
    store = Store(spark, output)
    inputs = [
        filesystem.fingerprint(spark, ageing_csv, cost_csv),
        strict,
        multiline,
        broken_cost_files,
    ]
    if store.marks.get("seeded_from") == inputs:
        return store

    with releasing_intermediates(spark):
        ageing, costs = run_concurrently(
            spark,
            lambda: materialize(
                validate_countries(
                    read_csv_delivery(spark, ageing_csv, AGEING_FILE, multiline)
                )
            ),
            lambda: validate_delivery(
                read_csv_delivery(spark, cost_csv, COST_FILE, multiline),
                COST_FILE.fields,
            ),
        )
        if broken_cost_files == "stop" and not strict:
            _fail_on_invalid_file(ageing, costs, store)
        if broken_cost_files == "withdraw":
            costs = _reject_invalid_files(costs)
        countries = accepted(ageing, AGEING_FILE.fields)
        costs = materialize(resolve_countries(costs, "pais", countries))
        indicators = {
            AGEING: countries.select(*POSITION_COLUMNS, *AGEING.columns[1:]),
            SEEDED_COST_LINES: to_indicator_rows(costs, COST_INDICATORS),
        }
        indicators_without_ids = {
            Table(table.name, table.fields[1:]): df for table, df in indicators.items()
        }
        run_concurrently(
            spark,
            lambda: _report_or_raise(ageing, costs, store, strict),
            lambda: enforce_constraints(
                {COUNTRIES: countries, **indicators_without_ids}
            ),
        )

        indicators_with_ids = {
            table: add_row_numbers_by_line(df, *POSITION_COLUMNS, "id_registro")
            for table, df in indicators.items()
        }
        staged = store.stage_all(
            {COUNTRIES: countries, **_build_quarantine_tables(ageing, costs)}
        ) | store.stage_all(indicators_with_ids)
        store.commit(
            {**staged, COST_INDICATORS: staged[SEEDED_COST_LINES]},
            {"seeded_from": inputs},
        )
    return store


def seed_unbroken_files(
    spark: SparkSession, ageing_csv: str, cost_csv: str, output: str, **options
) -> DataFrame:
    """Run ``seed`` on all cost files and, if any is invalid, retry with only the valid ones.

    Returns each stored cost indicator with its country, its source line and the ``attempt`` that loaded it.
    """
    try:
        store, attempt = (
            seed(
                spark, ageing_csv, cost_csv, output, broken_cost_files="stop", **options
            ),
            1,
        )
    except InvalidFileError as error:
        log.warning("%s Trying again without the broken files.", error)
        store, attempt = (
            seed(
                spark,
                ageing_csv,
                cost_csv,
                output,
                broken_cost_files="withdraw",
                **options,
            ),
            2,
        )
    keys = COST_INDICATORS.columns[:2]
    measures = COST_INDICATORS.columns[2:]
    joined = skew_join(
        store.read(SEEDED_COST_LINES), store.read(COUNTRIES), ["id_pais"]
    )
    return joined.select(
        *keys,
        "nombre_pais",
        *POSITION_COLUMNS,
        *measures,
        F.lit(attempt).alias("attempt"),
    )


def validate_countries(raw_ageing: DataFrame) -> DataFrame:
    """Validate ageing rows, accepting a row only if it is the first valid one for both its ID and its name."""
    validated = validate_delivery(raw_ageing, AGEING_FILE.fields)

    def flag_first_occurrences(key: Column, flag_column: str) -> DataFrame:
        first_positions = (
            validated.filter("reason IS NULL")
            .groupBy(key)
            .agg(F.min(F.struct(*POSITION_COLUMNS)).alias("first"))
        )
        return first_positions.select("first.*", F.lit(True).alias(flag_column))

    duplicate_reason = F.when(F.isnull("new_id"), "id_pais: repeated").when(
        F.isnull("new_name"), "nombre_pais: repeated"
    )
    return (
        validated.join(
            flag_first_occurrences(F.expr("try_cast(id_pais AS bigint)"), "new_id"),
            list(POSITION_COLUMNS),
            "left",
        )
        .join(
            flag_first_occurrences(F.col("nombre_pais"), "new_name"),
            list(POSITION_COLUMNS),
            "left",
        )
        .withColumn("reason", F.coalesce("reason", duplicate_reason))
        .drop("new_id", "new_name")
    )


def read_seeded_rows(store: Store) -> DataFrame:
    """Read and join the three source tables, returning one row per country and combination of indicators."""
    return join_indicators(*(store.read(table) for table in SOURCE_TABLES))


def _build_quarantine_tables(
    ageing: DataFrame, costs: DataFrame
) -> dict[Table, DataFrame]:
    return {
        quarantine_table(AGEING_FILE): rejected(ageing),
        quarantine_table(COST_FILE): rejected(costs),
    }


def _fail_on_invalid_file(ageing: DataFrame, costs: DataFrame, store: Store) -> None:
    if (
        first_invalid := rejected(costs)
        .agg(F.min(F.struct(*POSITION_COLUMNS, "reason")))
        .first()[0]
    ):
        store.publish(
            _build_quarantine_tables(ageing, costs), marks={"seeded_from": None}
        )
        raise InvalidFileError(
            f"Line {first_invalid.num_linea} of {first_invalid.archivo} is bad ({first_invalid.reason})."
        )


def _reject_invalid_files(costs: DataFrame) -> DataFrame:
    invalid_files = (
        rejected(costs)
        .selectExpr("archivo", "'in a broken file' AS withdrawn")
        .distinct()
    )
    flagged = attach_summary(costs, invalid_files, ["archivo"], "left")
    return flagged.withColumn("reason", F.coalesce("reason", "withdrawn")).drop(
        "withdrawn"
    )


def _report_or_raise(
    ageing: DataFrame, costs: DataFrame, store: Store, strict: bool
) -> None:
    # Safe to collect: a reason names a column and a rule, never a value, so there are only a few dozen.
    reason_counts = (
        union_with_source({AGEING_FILE: ageing, COST_FILE: costs}, "file")
        .groupBy("file", "reason")
        .count()
        .collect()
    )
    for file, reason, count in sorted(reason_counts, key=str):
        log.info(
            "%s: %d rows %s",
            file,
            count,
            f"rejected ({reason})" if reason else "accepted",
        )
    violations = {
        f"{file}, {reason}": count
        for file, reason, count in reason_counts
        if reason not in (None, UNKNOWN_COUNTRY)
    }
    if strict and violations:
        raise ConstraintError(violations)
    has_countries = any(
        file == AGEING_FILE.name and reason is None for file, reason, _ in reason_counts
    )
    if not has_countries and store.has(COUNTRIES):
        raise SeedRefused(
            "No row of the ageing file can be loaded. The source tables were left as they were."
        )
