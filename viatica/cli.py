"""The command line: ``python -m viatica <command> --help``.

A location is a folder on any file system that Spark can reach. Where noted it may be a JDBC URL,
whose credentials are taken from VIATICA_DB_USER and VIATICA_DB_PASSWORD.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from viatica import filesystem
from viatica.model import (
    AGEING_FILE,
    ALIASES,
    BIG_MAC_DOCUMENTS,
    COLLECTIONS,
    COST_DOCUMENTS,
    COST_FILE,
    JSON_LINES,
    SOURCE_TABLES,
)
from viatica.operators.constraints import ConstraintError
from viatica.plans import archive, deliveries, incremental
from viatica.plans.analyze import analyze
from viatica.plans.end_to_end import Exports, run_all
from viatica.plans.integrate import Sources
from viatica.plans.refresh import RefreshRefused, publish_to_database, refresh
from viatica.plans.seed import SeedRefused, seed
from viatica.reports.daily_cost import query_points, read_points
from viatica.session import start_session
from viatica.sources.database import Database
from viatica.sources.documents import DocumentSource
from viatica.sources.files import read_alias_csv, read_csv_delivery
from viatica.sources.store import ConcurrentCommitError, Store, read_tables
from viatica.streaming import enrichment, pairing, upserts
from viatica.streaming.running import stream_lines, stream_table
from viatica.tables import Table

log = logging.getLogger("viatica")

Arguments = argparse.Namespace
Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("models", "names", "plans", "quality", "reports", "sources", "steps")
# The optional parameters through which a query is told where to keep the tables that it writes.
_TARGETS = ("output", "warehouse", "archive", "replica", "quarantine")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if a job refused its input, in which case it has published nothing."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "deliver" and not (
        arguments.ageing_csv or arguments.cost_csv
    ):
        parser.error("deliver needs --ageing-csv, --cost-csv or both")
    if arguments.command == "run":
        exports = _build_exports(arguments)
        if any(exports) if arguments.documents else not all(exports):
            parser.error(
                "run needs either --documents, or --cost-export, --big-mac-export and --aliases-csv"
            )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if arguments.command == "list":
        for name, query in sorted(find_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        arguments.job(start_session(arguments.master), arguments)
    except (
        ConstraintError,
        SeedRefused,
        RefreshRefused,
        ConcurrentCommitError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        log.error("%s", error)
        return 1
    return 0


def find_queries() -> dict[str, Query]:
    """The warehouse's public functions that need only a session and a location to return rows."""
    queries = {}
    packages = [importlib.import_module(f"viatica.{name}") for name in QUERY_PACKAGES]
    for module in (
        found
        for each in packages
        for found in pkgutil.iter_modules(each.__path__, f"{each.__name__}.")
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            is_own = function.__module__ == module.name and not name.startswith(
                ("_", "read_")
            )
            returns_rows = function.__annotations__.get("return") == "DataFrame"
            if (
                is_own
                and returns_rows
                and required in (["spark", "location"], ["spark", "warehouse"])
            ):
                queries[name] = function
    return queries


def _seed(spark: SparkSession, arguments: Arguments) -> None:
    """Load the ageing and cost CSV files into the three source tables."""
    options = {
        name: getattr(arguments, name)
        for name in ("strict", "multiline", "broken_cost_files")
    }
    store = seed(
        spark, arguments.ageing_csv, arguments.cost_csv, arguments.output, **options
    )
    if arguments.publish_to:
        database = _build_database(spark, arguments.publish_to)
        database.create(*SOURCE_TABLES)
        database.reload({table: store.read(table) for table in SOURCE_TABLES})


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Integrate the sources and replace the warehouse's star."""
    quarantine = f"{arguments.warehouse}/quarantine"
    version = arguments.work and (
        arguments.sources_version or _fingerprint_sources(spark, arguments)
    )
    sources = _load_sources(spark, arguments, quarantine)
    screening = refresh(
        sources,
        arguments.warehouse,
        arguments.strict,
        work=arguments.work,
        sources_version=version,
    )
    log.info("Loaded %d of %d complete records.", screening.loadable, screening.records)
    if arguments.publish_to:
        database = _build_database(spark, arguments.publish_to)
        publish_to_database(
            Store(spark, arguments.warehouse), database, Store(spark, quarantine)
        )


def _archive(spark: SparkSession, arguments: Arguments) -> None:
    """Append the warehouse's star to an archive, as a numbered load."""
    archive.append_load(
        Store(spark, arguments.warehouse),
        Store(spark, arguments.archive),
        arguments.load,
    )


def _rollback(spark: SparkSession, arguments: Arguments) -> None:
    """Replace the warehouse's star by an archived load."""
    archive.roll_back(
        Store(spark, arguments.archive),
        arguments.load,
        Store(spark, arguments.warehouse),
    )


def _analyze(spark: SparkSession, arguments: Arguments) -> None:
    """Write the three reports of a warehouse."""
    warehouse = arguments.warehouse
    points = (
        query_points(_build_database(spark, warehouse))
        if _is_jdbc_url(warehouse)
        else read_points(spark, warehouse)
    )
    analyze(points, Store(spark, arguments.output))


def _run(spark: SparkSession, arguments: Arguments) -> None:
    """Seed, refresh and analyse in one go."""
    documents = arguments.documents or _build_exports(arguments)
    run_all(
        spark,
        arguments.ageing_csv,
        arguments.cost_csv,
        documents,
        arguments.output,
        arguments.multiline,
    )


def _deliver(spark: SparkSession, arguments: Arguments) -> None:
    """Merge later CSV deliveries into the source tables. Files that were merged before are skipped."""
    store = Store(spark, arguments.sources)
    if path := arguments.ageing_csv:
        delivery = read_csv_delivery(spark, path, AGEING_FILE, arguments.multiline)
        deliveries.merge_ageing_delivery(
            delivery, store, filesystem.fingerprint(spark, path)
        )
    if path := arguments.cost_csv:
        delivery = read_csv_delivery(spark, path, COST_FILE, arguments.multiline)
        deliveries.append_cost_delivery(
            delivery, store, filesystem.fingerprint(spark, path)
        )


def _increment(spark: SparkSession, arguments: Arguments) -> None:
    """Bring a table of integrated records up to date with new documents."""
    store = Store(spark, arguments.output)
    incremental.load_increment(
        _load_sources(spark, arguments, f"{arguments.output}/quarantine"), store
    )
    if arguments.compact:
        incremental.compact_records(store)


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job over the files that land in a folder named after each of its input tables."""

    def landed(table: Table) -> DataFrame:
        return stream_table(
            spark, f"{arguments.landing}/{table.name}", table, arguments.files_per_batch
        )

    def aliases() -> DataFrame:
        return Store(spark, arguments.tables).read(ALIASES)

    sink = {"output": arguments.output, "interval": arguments.interval}
    match arguments.name:
        case "documents":
            lines = stream_lines(
                spark,
                f"{arguments.landing}/{JSON_LINES.name}",
                arguments.files_per_batch,
            )
            query = upserts.ingest_documents(lines, **sink)
        case "prices":
            query = upserts.track_latest_prices(
                landed(BIG_MAC_DOCUMENTS), aliases(), **sink
            )
        case "weeks":
            query = upserts.track_weekly_costs(landed(COST_DOCUMENTS), **sink)
        case "pairs":
            query = pairing.pair_costs_with_prices(
                *map(landed, COLLECTIONS), aliases(), **sink
            )
        case "records":
            *tables, prices = read_tables(
                spark, arguments.tables, *SOURCE_TABLES, BIG_MAC_DOCUMENTS
            )
            query = enrichment.integrate_arrivals(
                Sources(*tables, landed(COST_DOCUMENTS), prices, aliases()), **sink
            )
        case "alerts":
            query = enrichment.alert_on_outliers(
                landed(COST_DOCUMENTS), read_points(spark, arguments.tables), **sink
            )
    query.awaitTermination()


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a report, check or model (see the list command), and show its first rows or write them all."""
    query = find_queries()[arguments.name]
    output = arguments.output
    if not output:
        query(spark, arguments.location).show(truncate=False)
        return
    names = [
        name
        for name in list(inspect.signature(query).parameters)[2:]
        if name in _TARGETS
    ]
    rows = query(
        spark,
        arguments.location,
        **{name: f"{output}/{name}" if names[1:] else output for name in names},
    )
    result = (
        f"{output}/results/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
        if names
        else output
    )
    rows.write.save(result, format=arguments.format, header=True)
    log.info("The result is in %s.", result)


def _build_exports(arguments: Arguments) -> Exports:
    return Exports(
        arguments.cost_export, arguments.big_mac_export, arguments.aliases_csv
    )


def _build_document_source(arguments: Arguments) -> DocumentSource | None:
    return arguments.document_format and DocumentSource(
        arguments.document_format, dict(arguments.document_option)
    )


def _fingerprint_sources(spark: SparkSession, arguments: Arguments) -> str:
    """A fingerprint of the source files. A source that is not made of files is taken to have changed."""
    source = _build_document_source(arguments)
    exports = (
        [source.options_for(collection).get("path") for collection in COLLECTIONS]
        if source
        else []
    )
    if _is_jdbc_url(arguments.sources) or None in exports:
        return uuid.uuid4().hex
    paths = arguments.sources, arguments.documents, arguments.aliases_csv, *exports
    return filesystem.fingerprint(spark, *filter(None, paths))


def _load_sources(
    spark: SparkSession, arguments: Arguments, quarantine: str
) -> Sources:
    if _is_jdbc_url(arguments.sources):
        tables = map(_build_database(spark, arguments.sources).read, SOURCE_TABLES)
    else:
        tables = read_tables(spark, arguments.sources, *SOURCE_TABLES)
    documents = arguments.documents or arguments.sources
    if source := _build_document_source(arguments):
        collections = [
            source.read(spark, collection, Store(spark, quarantine))
            for collection in COLLECTIONS
        ]
    else:
        collections = read_tables(spark, documents, *COLLECTIONS)
    if arguments.aliases_csv:
        aliases = read_alias_csv(spark, arguments.aliases_csv)
    else:
        aliases = Store(spark, documents).read(ALIASES)
    return Sources(*tables, *collections, aliases)


def _is_jdbc_url(location: str) -> bool:
    return location.startswith("jdbc:")


def _build_database(spark: SparkSession, url: str) -> Database:
    variables = {"user": "VIATICA_DB_USER", "password": "VIATICA_DB_PASSWORD"}
    return Database(
        spark,
        url,
        {name: os.environ[key] for name, key in variables.items() if key in os.environ},
    )


def _option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viatica", description=__doc__.partition("\n\n")[2]
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit or the Spark settings",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "list",
        help="List the reports, checks and models that the query command can run.",
    )

    def command(
        job: Callable[[SparkSession, Arguments], None], **required: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, meaning in required.items():
            subparser.add_argument(f"--{name}", required=True, help=meaning)
        return subparser

    def add_csv_files(subparser: argparse.ArgumentParser, required: bool) -> None:
        subparser.add_argument(
            "--ageing-csv", required=required, help="file or folder of ageing CSV files"
        )
        subparser.add_argument(
            "--cost-csv", required=required, help="file or folder of cost CSV files"
        )
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="quoted cells may contain line breaks",
        )

    def add_sources(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--sources", required=True, help="location or JDBC URL of the source tables"
        )
        subparser.add_argument(
            "--documents",
            help="location of the collections and dictionary, if not --sources",
        )
        subparser.add_argument(
            "--document-format",
            help="read the collections through this Spark data source",
        )
        meaning = "NAME=VALUE for that data source, in which {collection} stands for the collection's name"
        subparser.add_argument(
            "--document-option", action="append", default=[], type=_option, help=meaning
        )
        subparser.add_argument(
            "--aliases-csv",
            help="read the dictionary from a CSV file of origin and target",
        )

    seeding = command(_seed, output="location of the source tables")
    add_csv_files(seeding, required=True)
    seeding.add_argument(
        "--broken-cost-files",
        choices=("load", "withdraw", "stop"),
        default="load",
        help="whether to load the good lines of a cost file that has a bad one, leave the file out, or stop",
    )
    refreshing = command(_refresh, warehouse="location of the star")
    add_sources(refreshing)
    refreshing.add_argument(
        "--work", help="location for finished steps, from which a stopped run continues"
    )
    refreshing.add_argument(
        "--sources-version",
        help="names the state of sources that are not files, for --work",
    )
    for load in (seeding, refreshing):
        load.add_argument(
            "--strict", action="store_true", help="load nothing if any row does not fit"
        )
        load.add_argument(
            "--publish-to",
            metavar="JDBC_URL",
            help="also reload the tables into this database",
        )
    command(
        _analyze,
        warehouse="location or JDBC URL of the star",
        output="location of the reports",
    )
    for job in (_archive, _rollback):
        moving = command(
            job, warehouse="location of the star", archive="location of the archive"
        )
        moving.add_argument(
            "--load", type=int, required=job is _rollback, help="the number of the load"
        )
    running = command(_run, output="folder for all stages")
    running.add_argument(
        "--documents", help="location of the collections and dictionary as tables"
    )
    running.add_argument(
        "--cost-export", help="or else: file or folder of cost documents as JSON Lines"
    )
    running.add_argument("--big-mac-export", help="likewise of Big Mac documents")
    running.add_argument(
        "--aliases-csv", help="and a CSV file of the dictionary's origins and targets"
    )
    add_csv_files(running, required=True)
    add_csv_files(
        command(_deliver, sources="location of the source tables"), required=False
    )
    catching_up = command(_increment, output="location of the integrated records")
    add_sources(catching_up)
    catching_up.add_argument(
        "--compact",
        action="store_true",
        help="then rewrite the table without replaced rows",
    )
    streaming = command(
        _stream,
        landing="folder of landing folders",
        output="location of results and checkpoint",
    )
    streaming.add_argument(
        "name", choices=("documents", "prices", "weeks", "pairs", "records", "alerts")
    )
    streaming.add_argument(
        "--tables",
        default=".",
        help="location of the tables that the job looks documents up in",
    )
    streaming.add_argument(
        "--interval", help="keep running, with a batch this often, such as '1 minute'"
    )
    streaming.add_argument("--files-per-batch", type=int)
    querying = command(_query)
    querying.add_argument("name", choices=sorted(find_queries()), metavar="name")
    querying.add_argument(
        "location", help="location of the tables that the query reads"
    )
    querying.add_argument(
        "--output",
        help="a new folder for the result; a job keeps its tables there, and results/",
    )
    querying.add_argument(
        "--format", default="parquet", choices=("parquet", "csv", "json")
    )
    return parser
