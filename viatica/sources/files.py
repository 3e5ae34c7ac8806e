"""Parallel readers for delivered text files that track each row's source position.

Loads assign row numbers and deduplicate in file order, and a rejected row is only useful if it can be
traced to its source line. Every reader here therefore adds ``archivo`` and ``num_linea``, the 1-based
line number within the file. Both LF and CRLF line endings are supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from viatica.model import ALIASES, POSITION_COLUMNS
from viatica.operators.constraints import ConstraintError
from viatica.operators.joins import attach_summary
from viatica.scratch import materialize
from viatica.sources.csv_grammar import merge_multiline_records, split_csv_fields
from viatica.sources.store import Store
from viatica.tables import Field, Table, fields_of_type

_POSITION_TAG_PATTERN = r"\A(?!\s*\{)[^\t]*\t-?[0-9]{1,18}\t"


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Scan UTF-8 files line by line, in batch or streaming mode, as input for ``with_line_numbers``."""
    lines = reader.text(path, lineSep="\n")
    return lines.selectExpr(
        "_metadata.file_path AS archivo",
        "_metadata.file_block_start AS _split",
        "value AS texto",
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Number unshuffled ``scan_lines`` rows by position within the split plus the row count of earlier splits."""
    indexed_lines = materialize(
        lines.withColumn("_place", F.monotonically_increasing_id())
    )
    split_stats = indexed_lines.groupBy("archivo", "_split").agg(
        F.count("*").alias("size"), F.max("_place").alias("last_place")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("archivo").orderBy("_split")
    )
    offsets = split_stats.select(
        "archivo", "_split", (cumulative_count - F.col("last_place")).alias("_shift")
    )
    lines_with_offsets = attach_summary(indexed_lines, offsets, ["archivo", "_split"])
    return lines_with_offsets.selectExpr(
        "archivo",
        "_place + _shift AS num_linea",
        *lines.drop("archivo", "_split").columns,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files into one row per line, with ``archivo``, ``num_linea`` and ``texto``."""
    return with_line_numbers(_strip_carriage_return(scan_lines(spark.read, path)))


def with_tagged_positions(lines: DataFrame) -> DataFrame:
    """Parse the source position and text from tagged lines, leaving untagged lines unchanged.

    Forwarded lines may be duplicated or arrive out of order, so they use a tab-separated format: file
    name, line number, text. Tabs, line feeds and percent signs within a field are percent-encoded.
    """

    def decode_field(index: int) -> str:
        return rf"replace(replace(replace(split_part(texto, '\t', {index}), '%09', '\t'), '%0A', '\n'), '%25', '%')"

    field_exprs = {
        "archivo": decode_field(1),
        "num_linea": f"try_cast({decode_field(2)} AS bigint)",
        "texto": decode_field(3),
    }
    is_tagged = f"texto RLIKE r'{_POSITION_TAG_PATTERN}'"
    return lines.selectExpr(
        *(
            f"if({is_tagged}, {expr}, {name}) AS {name}"
            for name, expr in field_exprs.items()
        )
    )


def read_tagged_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read forwarded lines using only their tags. A malformed tag yields the actual file path and a null line number."""
    return with_tagged_positions(
        scan_lines(spark.read, path).withColumn("num_linea", F.lit(None))
    )


def read_csv_delivery(
    spark: SparkSession, path: str, layout: Table, multiline: bool = False
) -> DataFrame:
    """Read CSV files with a header row, mapping fields to the layout's columns by position.

    Fields remain strings so that invalid values can be reported verbatim. Each record also has its raw
    ``texto``, and a ``flaw`` if it does not match the layout. ``multiline`` allows line breaks inside quotes.
    """
    lines = scan_lines(spark.read, path)
    if multiline:
        records = split_csv_fields(
            _strip_carriage_return(merge_multiline_records(with_line_numbers(lines))),
            layout.columns,
        )
    else:
        records = with_line_numbers(
            split_csv_fields(_strip_carriage_return(lines), layout.columns)
        )
    return records.filter("num_linea > 1")


def read_stored_delivery(store: Store, layout: Table) -> DataFrame:
    """Read a delivery stored as string columns plus ``num_linea``, with the same columns as ``read_csv_delivery``."""
    raw_df = store.read(
        Table(
            layout.name,
            (Field("num_linea", "bigint"), *fields_of_type("string", *layout.columns)),
        )
    )
    return raw_df.selectExpr(
        f"'{layout.name}' AS archivo",
        "*",
        "string(NULL) AS texto",
        "string(NULL) AS flaw",
    )


def read_alias_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read source-to-target aliases from CSV. Raise on malformed lines, since skipping one would drop a country."""
    aliases = read_csv_delivery(spark, path, ALIASES, multiline)
    malformed_count, first_malformed = (
        aliases.filter("flaw IS NOT NULL")
        .agg(F.count("*"), F.min(F.struct(*POSITION_COLUMNS)))
        .first()
    )
    if malformed_count:
        raise ConstraintError(
            {
                f"broken dictionary lines, first line {first_malformed.num_linea} of {first_malformed.archivo}": malformed_count
            }
        )
    return aliases.select(*ALIASES.columns)


def _strip_carriage_return(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "texto",
        F.expr(r"if(endswith(texto, '\r'), left(texto, length(texto) - 1), texto)"),
    )
