"""Streams that maintain one row per key: current documents, current prices and weekly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viatica.functions.missing import all_not_null
from viatica.model import CATEGORIES, POSITION_COLUMNS, POSITION_FIELDS
from viatica.operators.joins import translate
from viatica.operators.selection import get_latest_rows
from viatica.plans.integrate import RECENCY_ORDER
from viatica.scratch import materialize
from viatica.session import run_concurrently
from viatica.sources.documents import (
    BAD_DOCUMENT_LINES,
    parse_document_lines,
    with_big_mac_price,
    with_daily_cost,
)
from viatica.sources.files import with_line_numbers, with_tagged_positions
from viatica.sources.store import Store
from viatica.streaming.running import UpsertTable, stage_append, commit_batches
from viatica.tables import Table, fields, fields_of_type

CURRENT_DOCUMENTS = UpsertTable(
    Table(
        "current_documents",
        (
            *fields(doc_id="string"),
            *POSITION_FIELDS,
            *fields(pais="string"),
            *fields_of_type("double", *CATEGORIES),
        ),
    ),
    merge=lambda df: get_latest_rows(df, ["doc_id"], POSITION_COLUMNS),
)
CURRENT_PRICES = UpsertTable(
    Table(
        "current_prices",
        fields(
            pais="string",
            doc_id="string",
            observado_en="timestamp_ntz",
            insertado_en="timestamp_ntz",
            precio_big_mac="double",
            n_documents="bigint",
        ),
    ),
    merge=lambda df: get_latest_rows(
        df, ["pais"], RECENCY_ORDER, n_documents=F.sum("n_documents")
    ),
)
WEEKLY_TOTALS = UpsertTable(
    Table(
        "weekly_costs",
        (
            *fields(continente="string", week_start="date"),
            *fields_of_type("bigint", "n_on_time", "n_late", "n_costs"),
            *fields_of_type("double", "total_cost", "max_cost"),
        ),
    ),
    merge=lambda df: df.groupBy("continente", "week_start").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_on_time", "n_late", "n_costs", "total_cost")
        ),
        F.max("max_cost").alias("max_cost"),
    ),
)


def ingest_documents(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest export of each cost document into ``CURRENT_DOCUMENTS``, by file name and line number.

    ``lines`` comes from ``stream_lines``, reading plain JSON Lines files or tagged, forwarded lines. Lines
    that are not JSON objects with a string ``_id`` are quarantined.
    """

    def ingest_batch(batch_df: DataFrame, store: Store) -> dict[Table, list[str]]:
        parsed_df = materialize(
            parse_document_lines(
                with_tagged_positions(with_line_numbers(batch_df)), needs_id=True
            )
        )
        staged_documents, staged_bad_lines = run_concurrently(
            store.spark,
            lambda: CURRENT_DOCUMENTS.stage(store, parsed_df.filter("reason IS NULL")),
            lambda: store.stage(
                BAD_DOCUMENT_LINES, parsed_df.filter("reason IS NOT NULL")
            ),
        )
        return {
            CURRENT_DOCUMENTS.table: staged_documents,
            BAD_DOCUMENT_LINES: stage_append(
                store, BAD_DOCUMENT_LINES, [staged_bad_lines]
            ),
        }

    return commit_batches(
        lines, ingest_batch, CURRENT_DOCUMENTS.table.name, output, interval
    )


def track_latest_prices(
    big_mac_documents: DataFrame,
    aliases: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest Big Mac price per country name. Late-arriving older observations never overwrite it."""

    def upsert_batch(batch_df: DataFrame, store: Store) -> dict[Table, list[str]]:
        df = translate(
            with_big_mac_price(batch_df).filter(all_not_null("pais", "precio_big_mac")),
            "pais",
            aliases,
        )
        return {
            CURRENT_PRICES.table: CURRENT_PRICES.stage(
                store, df.withColumn("n_documents", F.lit(1))
            )
        }

    return commit_batches(
        big_mac_documents, upsert_batch, CURRENT_PRICES.table.name, output, interval
    )


def read_latest_prices(store: Store) -> DataFrame:
    """Read the current output of ``track_latest_prices``."""
    return CURRENT_PRICES.read(store).drop("insertado_en")


def track_weekly_costs(
    cost_documents: DataFrame,
    output: str,
    late_after_hours: int = 168,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate costs by continent and observation week. Late documents are counted, but their costs are excluded."""

    def upsert_batch(batch_df: DataFrame, store: Store) -> dict[Table, list[str]]:
        documents_df = (
            with_daily_cost(batch_df.filter(all_not_null("continente", "observado_en")))
            .withColumn(
                "is_late",
                F.expr(
                    f"insertado_en - observado_en > INTERVAL {late_after_hours} HOURS"
                ),
            )
            .withColumn("cost", F.expr("if(is_late, NULL, daily_cost)"))
        )
        totals_df = documents_df.selectExpr(
            "continente",
            "trunc(date(observado_en), 'week') AS week_start",
            "int(NOT is_late) AS n_on_time",
            "int(is_late) AS n_late",
            "int(cost IS NOT NULL) AS n_costs",
            "cost AS total_cost",
            "cost AS max_cost",
        )
        return {WEEKLY_TOTALS.table: WEEKLY_TOTALS.stage(store, totals_df)}

    projected_df = cost_documents.select(
        "continente", "costos_diarios", "observado_en", "insertado_en"
    )
    return commit_batches(
        projected_df, upsert_batch, WEEKLY_TOTALS.table.name, output, interval
    )


def read_weekly_costs(store: Store) -> DataFrame:
    """Read the current output of ``track_weekly_costs``. ``week_start`` is a Monday."""
    return WEEKLY_TOTALS.read(store).selectExpr(
        "continente",
        "week_start",
        "n_on_time",
        "n_late",
        "try_divide(total_cost, n_costs) AS mean_cost",
        "max_cost",
    )
