"""Test streaming jobs on synthetic documents, covering out-of-order arrival, restarts and replayed batches."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, settings
from tests.writing import costs_json
from viatica.model import ALIASES, BIG_MAC_DOCUMENTS, COST_DOCUMENTS
from viatica.plans.integrate import Sources, integrate
from viatica.reports.daily_cost import COST
from viatica.sources.documents import BAD_DOCUMENT_LINES
from viatica.sources.store import Store
from viatica.streaming import enrichment, pairing, upserts
from viatica.streaming.running import (
    UpsertTable,
    stage_append,
    stream_lines,
    stream_table,
)
from viatica.tables import Table, fields

MONDAY = datetime(2024, 1, 1)


class LandingZone:
    """Landing folders for both collections, and an output location."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.output = str(folder / "output")

    def deliver(self, table, data):
        df = (
            self.spark.createDataFrame(data, table.schema)
            if isinstance(data, list)
            else data
        )
        df.coalesce(1).write.parquet(str(self.folder / table.name), mode="append")

    def stream(self, table):
        (self.folder / table.name).mkdir(exist_ok=True)
        return stream_table(
            self.spark, str(self.folder / table.name), table, files_per_batch=1
        )

    def result(self):
        return Store(self.spark, self.output)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path)


@pytest.fixture
def aliases(spark):
    return spark.createDataFrame([("Belta", "Bélta")], ALIASES.schema)


def at(hours):
    return None if hours is None else MONDAY + timedelta(hours=hours)


def price(doc_id, name, amount, observed, inserted=0):
    return doc_id, name, amount, at(observed), at(inserted)


def cost(doc_id, lodging, observed=0, inserted=0, name="Alfa", continent="Norte"):
    return (
        doc_id,
        name,
        None,
        None,
        continent,
        None,
        costs_json(lodging, 0, 0, 0),
        at(observed),
        at(inserted),
    )


def test_ingestion_upserts_latest_export_and_records_bad_lines(
    spark, landing, tmp_path
):
    def format_line(file_name, line_number, **document):
        return f"{file_name}\t{line_number}\t{json.dumps(document)}\n"

    batches = [
        format_line("b", 1, _id="x", país="New")
        + format_line("b", 2, _id=7)
        + 'b\t3\t{"cut\n',
        format_line("a", 9, _id="x", país="Old")
        + format_line("a", 2, _id="y", país="Old")
        + format_line("a", 10, _id="y"),
        format_line("b", 1, _id="x", país="New"),
    ]
    (tmp_path / "lines").mkdir()
    for batch_id, text in enumerate(batches):
        (tmp_path / "lines" / str(batch_id)).write_text(text)
        upserts.ingest_documents(
            stream_lines(spark, str(tmp_path / "lines")), landing.output
        ).awaitTermination()
    documents_df = upserts.CURRENT_DOCUMENTS.read(landing.result()).select(
        "doc_id", "num_linea", "pais"
    )
    assert_same_rows(documents_df, [("x", 1, "New"), ("y", 10, None)])
    expected_bad_lines = [
        ("b", 2, '{"_id": 7}', "no text _id"),
        ("b", 3, '{"cut', "no JSON object"),
    ]
    assert_same_rows(landing.result().read(BAD_DOCUMENT_LINES), expected_bad_lines)


def test_plain_jsonl_exports_are_ingested_across_restart(spark, landing, tmp_path):
    exports = {
        "b.jsonl": [
            *(json.dumps({"_id": "x", "país": f"Take {n}"}) for n in range(1, 301)),
            'a\tten\t{"_id": "z"}',
        ],
        "a.jsonl": ['{"_id": "x", "país": "Old"}', '{"n":\t1\t, "_id": "y"}\r'],
    }
    (tmp_path / "lines").mkdir()
    for name, lines in exports.items():
        (tmp_path / "lines" / name).write_bytes("\n".join(lines).encode())
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
            upserts.ingest_documents(
                stream_lines(spark, str(tmp_path / "lines")), landing.output
            ).awaitTermination()
    position_exprs = "substring_index(archivo, '/', -1)", "num_linea"
    documents_df = upserts.CURRENT_DOCUMENTS.read(landing.result()).selectExpr(
        "doc_id", *position_exprs, "pais"
    )
    assert_same_rows(
        documents_df, [("x", "b.jsonl", 300, "Take 300"), ("y", "a.jsonl", 2, None)]
    )
    bad_lines_df = (
        landing.result().read(BAD_DOCUMENT_LINES).selectExpr(*position_exprs, "texto")
    )
    assert_same_rows(bad_lines_df, [("b.jsonl", 301, exports["b.jsonl"][-1])])


def test_late_document_reads_only_periods_overlapping_join_window(
    landing, aliases, monkeypatch
):
    monkeypatch.setattr(pairing, "_MAX_FOLDERS", 1)
    recorded_reads = []
    read_folders = pairing.read_folders

    def deliver_and_process(costs, prices):
        landing.deliver(COST_DOCUMENTS, costs)
        landing.deliver(BIG_MAC_DOCUMENTS, prices)
        streams = landing.stream(COST_DOCUMENTS), landing.stream(BIG_MAC_DOCUMENTS)
        pairing.pair_costs_with_prices(
            *streams, aliases, landing.output
        ).awaitTermination()

    def spy_read_folders(spark, table, folders):
        recorded_reads.append((table.name, read_folders(spark, table, folders).count()))
        return read_folders(spark, table, folders)

    for days in (range(0, 365, 2), range(1, 365, 2)):
        costs = [cost(f"c{d}", 1, 24 * d, name="Cora") for d in days]
        deliver_and_process(costs, [price(f"p{d}", "Alfa", 2.0, 24 * d) for d in days])
    monkeypatch.setattr(pairing, "read_folders", spy_read_folders)
    deliver_and_process(
        [cost("late", 1, observed=24 * 215), cost("current", 1, observed=24 * 500)], []
    )
    assert recorded_reads == [("seen_costs", 0), ("seen_prices", 90)]
    pairs_df = (
        landing.result()
        .read(pairing.COST_PRICE_PAIRS)
        .select("cost_doc_id", "big_mac_doc_id")
    )
    assert_same_rows(pairs_df, [("late", f"p{d}") for d in range(185, 246)])


@pytest.mark.parametrize("committed", [False, True])
def test_batch_interrupted_before_or_after_commit_is_applied_exactly_once(
    landing, aliases, monkeypatch, committed
):
    original_commit = Store.commit

    def commit_with_failure(store, contents, marks):
        if committed or store.version == 0:
            original_commit(store, contents, marks)
        if marks["current_prices_batch"] == 1:
            raise InterruptedError

    landing.deliver(
        BIG_MAC_DOCUMENTS, [price("a", "Bélta", 4.0, 50), price("b", None, 1.0, 99)]
    )
    landing.deliver(
        BIG_MAC_DOCUMENTS,
        [
            price("c", "Belta", 5.0, 50, inserted=1),
            price("d", "Belta", float("nan"), 99),
        ],
    )
    landing.deliver(
        BIG_MAC_DOCUMENTS,
        [price("e", "Bélta", 6.0, 10, inserted=999), price("f", "Bélta", 7.0, None)],
    )
    start_query = partial(
        upserts.track_latest_prices,
        landing.stream(BIG_MAC_DOCUMENTS),
        aliases,
        landing.output,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "commit", commit_with_failure)
        start_query().awaitTermination()
    start_query().awaitTermination()
    assert upserts.read_latest_prices(landing.result()).collect() == [
        ("Bélta", "c", at(50), 5.0, 4)
    ]


def test_lost_checkpoint_raises_instead_of_skipping_batches(landing, aliases):
    landing.result().commit({}, {"current_prices_batch": 7})
    landing.deliver(BIG_MAC_DOCUMENTS, [price("a", "Bélta", 4.0, 50)])
    with pytest.raises(StreamingQueryException, match="behind its tables"):
        upserts.track_latest_prices(
            landing.stream(BIG_MAC_DOCUMENTS), aliases, landing.output
        ).awaitTermination()


def test_weekly_costs_count_late_documents_separately(landing):
    for documents in (
        [
            cost("a", 10),
            cost("b", 99, observed=168, inserted=5000),
            cost("c", 1, continent=None),
        ],
        [
            cost("d", 30, observed=167, inserted=335),
            cost("e", 99, inserted=168.001),
            cost("f", None),
            cost("g", 1, observed=None),
        ],
    ):
        landing.deliver(COST_DOCUMENTS, documents)
        upserts.track_weekly_costs(
            landing.stream(COST_DOCUMENTS), landing.output
        ).awaitTermination()
    expected = [
        ("Norte", date(2024, 1, 1), 3, 1, 20.0, 30.0),
        ("Norte", date(2024, 1, 8), 0, 1, None, None),
    ]
    assert_same_rows(upserts.read_weekly_costs(landing.result()), expected)


def test_stream_join_matches_regardless_of_arrival_order(landing, aliases):
    for costs, prices in (
        (
            [cost("early", 1), cost("much later", 1, observed=9000)],
            [price("waiting", "Belta", 2.0, 0)],
        ),
        (
            [cost("together", 1, observed=721)],
            [price("edge", "Alfa", 3.0, 720), price("too far", "Alfa", 3.0, -720.001)],
        ),
        (
            [cost("late", None, name="Bélta"), cost("timeless", 1, observed=None)],
            [price("no price", "Alfa", None, 0)],
        ),
    ):
        landing.deliver(COST_DOCUMENTS, costs)
        landing.deliver(BIG_MAC_DOCUMENTS, prices)
        streams = landing.stream(COST_DOCUMENTS), landing.stream(BIG_MAC_DOCUMENTS)
        pairing.pair_costs_with_prices(
            *streams, aliases, landing.output
        ).awaitTermination()
    expected = [
        ("early", "edge", "Alfa", 1.0, 3.0),
        ("together", "edge", "Alfa", 1.0, 3.0),
        ("late", "waiting", "Bélta", None, 2.0),
    ]
    assert_same_rows(landing.result().read(pairing.COST_PRICE_PAIRS), expected)


def test_streaming_integration_matches_batch(spark, landing, awkward_tables):
    sources = Sources.read(spark, awkward_tables)
    for predicate in ("doc_id RLIKE '[0-7]$'", "doc_id NOT RLIKE '[0-7]$'"):
        landing.deliver(COST_DOCUMENTS, sources.cost_documents.filter(predicate))
        streaming_sources = replace(
            sources, cost_documents=landing.stream(COST_DOCUMENTS)
        )
        enrichment.integrate_arrivals(
            streaming_sources, landing.output
        ).awaitTermination()
    assert_same_rows(
        landing.result().read(enrichment.STREAMED_RECORDS), integrate(sources, "doc_id")
    )


def test_alerts_are_raised_only_strictly_outside_iqr_fences(spark, landing):
    baseline_df = spark.createDataFrame(
        [("Norte", Decimal(n)) for n in (1, 2, 3, 4, 5)],
        f"continente string, {COST} decimal(13,2)",
    )
    for documents in (
        [cost("on the fence", 7.004), cost("high", 7.005), cost("overflow", 1e9)],
        [
            cost("low", -1.01),
            cost("elsewhere", 99, continent="Sur"),
            cost("no price", None),
        ],
    ):
        landing.deliver(COST_DOCUMENTS, documents)
        enrichment.alert_on_outliers(
            landing.stream(COST_DOCUMENTS), baseline_df, landing.output
        ).awaitTermination()
    alerts_df = landing.result().read(enrichment.COST_ALERTS).drop("pais", "continente")
    assert_same_rows(
        alerts_df,
        [
            ("high", Decimal("7.01"), -1.0, 7.0, "high"),
            ("low", Decimal("-1.01"), -1.0, 7.0, "low"),
        ],
    )


def test_upsert_defers_compaction_until_pending_batch_limit_is_exceeded(spark):
    table = Table("totals", fields(id="bigint", n="bigint"))
    totals = UpsertTable(
        table,
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        max_pending_batches=2,
    )
    store, folder_counts = Store(spark), []
    for size in (50_000, 1, 1, 1):
        store.commit(
            {table: totals.stage(store, spark.range(size).withColumn("n", F.lit(1)))}
        )
        folder_counts.append(len(store.folders(table)))
        assert totals.read(store).filter("id = 0").collect() == [(0, store.version)]
    assert folder_counts == [1, 2, 3, 1]


def test_append_only_table_stays_within_folder_limit(spark):
    table = Table("log", fields(id="bigint"))
    store = Store(spark)
    for batch_id in range(6):
        store.commit(
            {
                table: stage_append(
                    store,
                    table,
                    [store.stage(table, spark.range(batch_id, batch_id + 1))],
                    max_folders=4,
                )
            }
        )
        assert len(store.folders(table)) <= 4
    assert_same_rows(store.read(table), spark.range(6))
