"""Strict CSV grammar shared by all loaders.

Spark's CSV reader silently repairs stray and unclosed quotes and skips blank lines. A database bulk
load rejects them, so lines are validated directly against the grammar: a field is either fully quoted,
with inner quotes doubled, or contains no quotes or commas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viatica.model import POSITION_COLUMNS
from viatica.scratch import materialize

# Quotes spanning more lines than this are treated as two quoting errors, not one multiline field.
MAX_RECORD_LINES = 10_000

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|[^",]*+)'
_ENDS_INSIDE_QUOTES = rf'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
_STARTS_INSIDE_QUOTES = rf'\A{_QUOTED_CONTENT}"(?:,{_FIELD})*+\r?\z'


def split_csv_fields(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split ``texto`` into one string column per name. Malformed records get nulls and an error in ``flaw``.

    An unquoted empty field is null, a quoted one is an empty string, and whitespace is preserved.
    """
    is_well_formed = F.col("texto").rlike(
        rf"\A{_FIELD}(?:,{_FIELD}){{{len(column_names) - 1}}}\z"
    )
    raw_fields = F.regexp_extract_all(
        F.concat("texto", F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )
    # Exploding a single-element array stops Spark from inlining the regex into every column that uses it.
    tokenized = records.withColumn(
        "_fields", F.explode(F.array(F.when(is_well_formed, raw_fields)))
    )

    def build_unquote_expr(field_expr: str) -> str:
        unquoted = (
            f"""replace(substr({field_expr}, 2, length({field_expr}) - 2), '""', '"')"""
        )
        return f"""if(startswith({field_expr}, '"'), {unquoted}, nullif({field_expr}, ''))"""

    has_valid_quoting = F.col("texto").rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    parse_error = F.when(
        F.isnull("_fields"),
        F.when(has_valid_quoting, "wrong number of cells").otherwise("broken quotes"),
    )
    field_columns = {
        name: F.expr(build_unquote_expr(f"_fields[{index}]"))
        for index, name in enumerate(column_names)
    }
    return tokenized.withColumns({**field_columns, "flaw": parse_error}).drop("_fields")


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each record containing quoted line breaks into one row, keeping its first line number.

    A multiline record starts on a line with an odd number of quotes and ends on the next such line, so only
    those lines are windowed per file. An unpaired line stays malformed and does not consume other lines.
    """
    file_window = Window.partitionBy("archivo").orderBy("num_linea")
    boundaries = lines.filter("""regexp_count(texto, '"') % 2 = 1""").select(
        *POSITION_COLUMNS,
        F.col("texto").rlike(_ENDS_INSIDE_QUOTES).alias("opens"),
        F.col("texto").rlike(_STARTS_INSIDE_QUOTES).alias("closes"),
    )
    last_line = F.lead("num_linea").over(file_window)
    pairs_with_next = (
        F.col("opens")
        & F.lead("closes").over(file_window)
        & (last_line - F.col("num_linea") < MAX_RECORD_LINES)
    )
    boundaries = boundaries.withColumns(
        {
            "last_line": last_line,
            "fits": pairs_with_next.eqNullSafe(True),
            "n": F.row_number().over(file_window),
        }
    )
    # In a run of lines that each pair with the next, every second line closes the preceding line's record.
    position_in_run = F.col("n") - F.max(F.expr("if(fits, 0, n)")).over(file_window)
    record_starts = boundaries.withColumn("place", position_in_run).filter(
        "place % 2 = 1"
    )
    explode_lines_expr = "explode(sequence(num_linea, last_line)) AS num_linea"
    line_to_record = materialize(
        record_starts.selectExpr("archivo", "num_linea AS first", explode_lines_expr)
    )

    record_text = F.expr(
        r"array_join(sort_array(collect_list(struct(num_linea, texto))).texto, '\n') AS texto"
    )
    merged_records = (
        lines.join(line_to_record, list(POSITION_COLUMNS))
        .groupBy("archivo", "first")
        .agg(record_text)
    )
    return (
        lines.join(line_to_record, list(POSITION_COLUMNS), "left_anti")
        .select(*POSITION_COLUMNS, "texto")
        .union(merged_records)
    )
