"""Stream-static joins that enrich incoming cost documents and append the results.

The static side is computed once when a query starts. Restart the query to pick up changes to it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viatica.functions.numbers import row_sum, to_cents
from viatica.model import CATEGORIES, MONEY_SUM_TYPE, RECORD_FIELDS
from viatica.operators.boxplot import outlier_side
from viatica.operators.joins import attach_summary
from viatica.plans.integrate import (
    Sources,
    build_complete_records,
    join_countries_with_prices,
)
from viatica.reports.distribution import CONTINENT_KEY, compute_continent_fences
from viatica.sources.documents import with_prices
from viatica.sources.store import Store
from viatica.streaming.running import append_rows, stage_append, commit_batches
from viatica.tables import Table, fields, fields_of_type

STREAMED_RECORDS = Table("streamed_records", (*fields(doc_id="string"), *RECORD_FIELDS))
COST_ALERTS = Table(
    "cost_alerts",
    (
        *fields_of_type("string", "doc_id", "pais", "continente"),
        *fields(
            daily_cost=MONEY_SUM_TYPE,
            fence_low="double",
            fence_high="double",
            side="string",
        ),
    ),
)


def integrate_arrivals(
    sources: Sources, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append complete records from the ``sources.cost_documents`` stream, using the same rules as a refresh.

    Each micro-batch is joined as a static DataFrame, so skewed join keys are salted just as in a refresh.
    """
    countries = join_countries_with_prices(sources)

    def integrate_batch(batch_df: DataFrame, store: Store) -> dict[Table, list[str]]:
        records = build_complete_records(
            replace(sources, cost_documents=batch_df), countries
        )
        return {
            STREAMED_RECORDS: stage_append(
                store, STREAMED_RECORDS, [store.stage(STREAMED_RECORDS, records)]
            )
        }

    Store(countries.sparkSession, output).create(STREAMED_RECORDS)
    return commit_batches(
        sources.cost_documents, integrate_batch, STREAMED_RECORDS.name, output, interval
    )


def alert_on_outliers(
    cost_documents: DataFrame,
    points: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert for each document whose daily cost is outside its continent's fences, computed from ``points``.

    Prices are rounded to cents first to match the warehouse's precision.
    """
    rounded_prices = with_prices(cost_documents).withColumns(
        {name: to_cents(name) for name in CATEGORIES}
    )
    costs = rounded_prices.withColumn("daily_cost", row_sum(*CATEGORIES))
    classified_costs = attach_summary(
        costs, compute_continent_fences(points), CONTINENT_KEY
    ).withColumn("side", outlier_side("daily_cost"))
    return append_rows(
        classified_costs.filter("side IS NOT NULL"), COST_ALERTS, output, interval
    )
