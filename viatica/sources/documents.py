"""Read cost and Big Mac documents, flatten their nested prices and profile them for schema drift."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viatica.functions.missing import nan_to_null
from viatica.functions.numbers import row_sum
from viatica.model import (
    BIG_MAC_DOCUMENTS,
    CATEGORIES,
    COST_DOCUMENTS,
    JSON_LINES,
    LINE_FIELDS,
    POSITION_COLUMNS,
    POSITION_FIELDS,
)
from viatica.operators.columns import union_with_source, union_all
from viatica.operators.constraints import ConstraintError
from viatica.operators.json_objects import (
    MAX_DEPTH,
    extract_fields,
    is_too_deep,
    profile_fields,
)
from viatica.operators.selection import get_latest_rows
from viatica.scratch import materialize
from viatica.sources.files import read_lines
from viatica.sources.store import Store
from viatica.tables import Field, Table, fields_of_type

# Maps column names to source document field names, where they differ.
DOCUMENT_FIELDS = {
    "doc_id": "_id",
    "pais": "país",
    "poblacion": "población",
    "region": "región",
    "costos_diarios": "costos_diarios_estimados_en_dólares",
}
AVERAGE_PRICE = "precio_promedio_usd"

_STRING_COLUMNS = ("pais", "capital", "continente", "region")

FLAT_DOCUMENTS = Table(
    "flat_documents",
    (
        *POSITION_FIELDS,
        *fields_of_type("string", *_STRING_COLUMNS),
        *fields_of_type("double", "poblacion", *CATEGORIES),
    ),
)
BAD_DOCUMENT_LINES = Table(
    "bad_document_lines", (*LINE_FIELDS, Field("reason", "string"))
)


def get_document_field_name(column: str) -> str:
    """Return the source document field name for a column."""
    return DOCUMENT_FIELDS.get(column, column)


@dataclass(frozen=True)
class DocumentSource:
    """A Spark data source for document collections. ``{collection}`` in an option expands to the collection name.

    For JSON Lines exports use ``DocumentSource("json", {"path": "/exports/{collection}"})``. A
    document database needs its own Spark connector on the classpath, and that connector's options.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)

    def read(
        self, spark: SparkSession, collection: Table, quarantine: Store | None = None
    ) -> DataFrame:
        """Read a full collection using its declared schema.

        JSON Lines are read with ``read_export``. Other sources apply their own type coercion rules.
        """
        options = self.options_for(collection)
        if self.format == "json":
            return read_export(spark, options["path"], collection, quarantine)
        # Read integers as decimals first, because exports often write them like 52310.0.
        integer_columns = [
            column.name for column in collection.fields if column.type == "bigint"
        ]
        read_types = {
            column.name: column.type for column in collection.fields
        } | dict.fromkeys(integer_columns, "decimal(38,6)")
        schema = ", ".join(
            f"`{get_document_field_name(name)}` {data_type}"
            for name, data_type in read_types.items()
        )
        documents = (
            spark.read.format(self.format)
            .options(**options)
            .schema(schema)
            .load()
            .toDF(*collection.columns)
        )
        return documents.withColumns(
            {name: F.round(name).try_cast("bigint") for name in integer_columns}
        )

    def options_for(self, collection: Table) -> dict[str, str]:
        return {
            name: value.replace("{collection}", collection.name)
            for name, value in self.options.items()
        }


def export_quarantine_table(collection: Table) -> Table:
    """Return the quarantine table for invalid lines in a collection's export."""
    return Table(f"{collection.name}_bad_lines", BAD_DOCUMENT_LINES.fields)


def read_export(
    spark: SparkSession, path: str, collection: Table, quarantine: Store | None = None
) -> DataFrame:
    """Read a collection from JSON Lines files. Fields that are missing or have the wrong JSON type are null.

    Documents are deduplicated by string ``_id``, keeping the last in file and line order. Those without a string id
    get one from their file and line number. Lines that are not a single valid JSON object are written to
    ``quarantine``, or raise ``ConstraintError`` if no quarantine store is given.
    """
    parsed = materialize(parse_document_lines(read_lines(spark, path), collection))
    bad_lines = parsed.filter("reason IS NOT NULL")
    documents = parsed.filter("reason IS NULL").drop("texto", "reason")
    if quarantine:
        quarantine.publish({export_quarantine_table(collection): bad_lines})
    elif bad_line_count := bad_lines.count():
        raise ConstraintError(
            {f"{collection.name} has lines that are no document": bad_line_count}
        )

    with_generated_ids = documents.filter("doc_id IS NULL").withColumn(
        "doc_id", F.concat_ws(":", *POSITION_COLUMNS)
    )
    deduplicated = union_all(
        [
            get_latest_rows(
                documents.filter("doc_id IS NOT NULL"), ["doc_id"], POSITION_COLUMNS
            ),
            with_generated_ids,
        ]
    )
    return materialize(
        deduplicated.select(
            *(
                _to_declared_type(column).alias(column.name)
                for column in collection.fields
            )
        )
    )


def _to_declared_type(column: Field) -> Column:
    """Build a column of the declared type from the string and numeric output of ``parse_document_lines``."""
    if column.name == "costos_diarios":
        return F.to_json(
            F.struct(
                *(
                    F.struct(F.col(name).alias(AVERAGE_PRICE)).alias(name)
                    for name in CATEGORIES
                )
            )
        )
    return F.col(
        f"whole_{column.name}" if column.type == "bigint" else column.name
    ).try_cast(column.type)


def _round_to_integer(column: str) -> Column:
    """Round a parsed number half away from zero. Values too large to be exact as doubles are reparsed as decimals."""
    field_name = get_document_field_name(column)
    exact_value = F.from_json("texto", f"`{field_name}` decimal(19,0)")[field_name]
    return F.when(F.abs(column) >= 2**53, exact_value).otherwise(
        F.col(column).try_cast("decimal(19,0)")
    )


def extract_collections(
    spark: SparkSession, source: DocumentSource, quarantine: Store | None = None
) -> DataFrame:
    """Flatten and union both collections, adding a ``collection`` column and dropping the document id."""
    flattened = {
        COST_DOCUMENTS: with_prices(source.read(spark, COST_DOCUMENTS, quarantine)),
        BIG_MAC_DOCUMENTS: with_big_mac_price(
            source.read(spark, BIG_MAC_DOCUMENTS, quarantine)
        ),
    }
    return union_with_source(flattened, "collection").drop("doc_id")


def with_prices(cost_documents: DataFrame) -> DataFrame:
    """Flatten the nested ``costos_diarios`` into one unrounded price column per category.

    Costs that are nested too deeply to parse fail the job instead of being treated as missing prices.
    """
    price_paths = {category: (category, AVERAGE_PRICE) for category in CATEGORIES}
    is_within_depth_limit = F.col("is_object") | ~is_too_deep("costos_diarios")
    depth_check = F.assert_true(
        is_within_depth_limit,
        f"A document's costos_diarios is nested more than {MAX_DEPTH} levels deep.",
    )
    parsed = extract_fields(cost_documents, "costos_diarios", price_paths).filter(
        F.isnull(depth_check)
    )
    return parsed.drop("costos_diarios", "is_object")


def with_daily_cost(cost_documents: DataFrame) -> DataFrame:
    """Apply ``with_prices`` and sum the four prices as ``daily_cost``, which is null if any is null or NaN."""
    return with_prices(cost_documents).withColumn(
        "daily_cost", nan_to_null(row_sum(*CATEGORIES))
    )


def with_big_mac_price(big_mac_documents: DataFrame) -> DataFrame:
    """Replace ``precio_big_mac_usd`` with ``precio_big_mac``, converting NaN to null."""
    return big_mac_documents.withColumn(
        "precio_big_mac", nan_to_null("precio_big_mac_usd")
    ).drop("precio_big_mac_usd")


def parse_document_lines(
    lines: DataFrame, collection: Table = COST_DOCUMENTS, needs_id: bool = False
) -> DataFrame:
    """Parse exported lines into string and numeric columns, flattening nested costs into four price columns.

    Invalid lines get a rejection ``reason``, and only those lines retain their raw ``texto``.
    """
    numeric_paths, string_paths = {}, {}
    for column in collection.fields:
        field_name = get_document_field_name(column.name)
        if column.name == "costos_diarios":
            numeric_paths |= {
                category: (field_name, category, AVERAGE_PRICE)
                for category in CATEGORIES
            }
        else:
            (numeric_paths if column.type in ("bigint", "double") else string_paths)[
                column.name
            ] = (field_name,)
    reason = F.when(
        ~F.col("is_object"),
        F.when(is_too_deep("texto"), "nested too deeply").otherwise("no JSON object"),
    )
    if needs_id:
        reason = reason.when(F.isnull("doc_id"), "no text _id")
    parsed = (
        extract_fields(lines, "texto", numeric_paths, string_paths)
        .withColumn("reason", reason)
        .drop("is_object")
    )
    rounded_columns = {
        f"whole_{col.name}": _round_to_integer(col.name)
        for col in collection.fields
        if col.type == "bigint"
    }
    return parsed.withColumns(
        {**rounded_columns, "texto": F.expr("if(reason IS NULL, NULL, texto)")}
    )


def load_document_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Store exported cost documents as flat rows, and quarantine the lines that are no JSON object."""
    store.commit(
        store.stage_split(
            parse_document_lines(lines),
            "reason IS NULL",
            FLAT_DOCUMENTS,
            BAD_DOCUMENT_LINES,
        )
    )
    return store.read(FLAT_DOCUMENTS)


def document_schema_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile the field paths and JSON types in the exported documents to detect schema drift before a load.

    Duplicate deliveries of the same line are counted once.
    """
    counts = materialize(
        profile_fields(
            Store(spark, location).read(JSON_LINES), "texto", POSITION_COLUMNS
        )
    )
    total_documents = counts.filter("path IS NULL").select("n_documents").scalar()
    return counts.filter("path IS NOT NULL").withColumn(
        "share", F.col("n_documents") / total_documents
    )
