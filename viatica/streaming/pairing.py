"""Streaming time-range join of costs and Big Mac prices by country.

Without a watermark, Spark's built-in stream-stream join would keep both full collections in its state
store, with all rows for a high-volume country in one partition. Instead, previously seen documents are
stored in Parquet tables partitioned by event-time bucket. Each batch reads only the buckets matching or
adjacent to those of the other side's new documents, however late they arrive, and the join splits hot keys.
"""

from __future__ import annotations

import posixpath
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viatica import filesystem
from viatica.functions.missing import all_not_null
from viatica.operators.columns import union_all
from viatica.operators.joins import translate
from viatica.operators.temporal import time_range_join, time_bucket
from viatica.scratch import materialize
from viatica.session import run_concurrently
from viatica.sources.documents import with_big_mac_price, with_daily_cost
from viatica.sources.store import Store, read_folders
from viatica.streaming.running import stage_append, commit_batches, compact_folders
from viatica.tables import Table, fields

# Maximum number of folders per time bucket in each table.
_MAX_FOLDERS = 16

SEEN_COSTS = Table(
    "seen_costs",
    fields(
        pais="string",
        observado_en="timestamp_ntz",
        cost_doc_id="string",
        daily_cost="double",
    ),
)
SEEN_PRICES = Table(
    "seen_prices",
    fields(
        pais="string",
        observado_en="timestamp_ntz",
        big_mac_doc_id="string",
        precio_big_mac="double",
    ),
)
COST_PRICE_PAIRS = Table(
    "cost_price_pairs",
    fields(
        cost_doc_id="string",
        big_mac_doc_id="string",
        pais="string",
        daily_cost="double",
        precio_big_mac="double",
    ),
)


def pair_costs_with_prices(
    cost_documents: DataFrame,
    big_mac_documents: DataFrame,
    aliases: DataFrame,
    output: str,
    hours: int = 720,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each same-country cost and price pair observed at most ``hours`` apart, once both have arrived."""
    costs = with_daily_cost(cost_documents).selectExpr(
        "pais", "observado_en", "doc_id AS cost_doc_id", "daily_cost"
    )
    prices = with_big_mac_price(big_mac_documents).selectExpr(
        "pais", "observado_en", "doc_id AS big_mac_doc_id", "precio_big_mac"
    )
    combined_stream = union_all(
        [costs, prices.filter("precio_big_mac IS NOT NULL")]
    ).filter(all_not_null("pais", "observado_en"))
    label = f"period_{hours}h"

    def join_batch(batch_df: DataFrame, store: Store) -> dict[Table, list[str]]:
        normalized_df = materialize(
            translate(batch_df, "pais", aliases).withColumn(
                label, time_bucket("observado_en", hours)
            )
        )
        new_costs = normalized_df.filter("precio_big_mac IS NULL")
        new_prices = normalized_df.filter("precio_big_mac IS NOT NULL")
        join_sides = {SEEN_COSTS: new_costs, SEEN_PRICES: new_prices}
        new_folders = run_concurrently(
            store.spark,
            *(
                partial(_stage_by_time_bucket, store, *side, label)
                for side in join_sides.items()
            ),
        )
        old_costs, old_prices = (
            _read_adjacent_time_buckets(store, table, other_folders)
            for table, other_folders in zip(join_sides, reversed(new_folders))
        )

        all_prices = old_prices.union(new_prices.select(*SEEN_PRICES.columns))
        pairs = _join_costs_with_prices(new_costs, all_prices, hours).union(
            _join_costs_with_prices(old_costs, new_prices, hours)
        )
        state_folders = {
            table: _append_by_time_bucket(store, table, folders)
            for table, folders in zip(join_sides, new_folders)
        }
        return {
            **state_folders,
            COST_PRICE_PAIRS: stage_append(
                store, COST_PRICE_PAIRS, [store.stage(COST_PRICE_PAIRS, pairs)]
            ),
        }

    output_store = Store(aliases.sparkSession, output).create(
        SEEN_COSTS, SEEN_PRICES, COST_PRICE_PAIRS
    )
    if any(
        f"/{label}=" not in folder
        for table in (SEEN_COSTS, SEEN_PRICES)
        for folder in output_store.folders(table)
    ):
        raise ValueError(
            f"The documents in {output} were not stored for pairs {hours} hours apart."
        )
    return commit_batches(
        combined_stream, join_batch, COST_PRICE_PAIRS.name, output, interval
    )


def _join_costs_with_prices(
    costs: DataFrame, prices: DataFrame, hours: int
) -> DataFrame:
    prices = prices.select(*SEEN_PRICES.columns).withColumnRenamed(
        "observado_en", "priced_at"
    )
    return time_range_join(
        costs.select(*SEEN_COSTS.columns),
        prices,
        ["pais"],
        "observado_en",
        "priced_at",
        hours,
    )


def _period(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _stage_by_time_bucket(
    store: Store, table: Table, documents: DataFrame, label: str
) -> list[str]:
    root = store.stage(
        table.extended(**{label: "bigint"}),
        documents.hint("rebalance", label),
        partition_by=[label],
    )
    return [
        f"{root}/{partition}" for partition in filesystem.children(store.spark, root)
    ]


def _read_adjacent_time_buckets(
    store: Store, table: Table, other_folders: list[str]
) -> DataFrame:
    buckets = {
        _period(folder) + offset for folder in other_folders for offset in (-1, 0, 1)
    }
    return read_folders(
        store.spark,
        table,
        [folder for folder in store.folders(table) if _period(folder) in buckets],
    )


def _append_by_time_bucket(
    store: Store, table: Table, new_folders: list[str]
) -> list[str]:
    """Return the table's folders after an append, compacting each time bucket separately so no folder mixes buckets."""
    folders_by_bucket = groupby(
        sorted([*store.folders(table), *new_folders], key=_period),
        key=posixpath.basename,
    )
    return [
        folder
        for partition, folders in folders_by_bucket
        for folder in compact_folders(
            store, table, list(folders), _MAX_FOLDERS, partition
        )
    ]
