"""Helpers for writing and reading small Parquet input tables without Spark."""

from __future__ import annotations

import json
from collections.abc import Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from viatica import model
from viatica.tables import Field, Table, fields_of_type

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(24,6)": pa.decimal128(24, 6),
}
_DELIVERY_TABLES = [
    Table(
        layout.name,
        (Field("num_linea", "bigint"), *fields_of_type("string", *layout.columns)),
    )
    for layout in (model.AGEING_FILE, model.COST_FILE)
]
_INPUT_TABLES = (
    *_DELIVERY_TABLES,
    model.CSV_LINES,
    model.JSON_LINES,
    *model.SOURCE_TABLES,
    *model.COLLECTIONS,
    model.ALIASES,
    *model.STAR_TABLES,
)


def write_tables(folder: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write every input table to Parquet using the rows passed under its name. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in _INPUT_TABLES:
        rows = rows_by_table.pop(table.name, [])
        columns = {
            field.name: _to_arrow_array([row[i] for row in rows], field.type)
            for i, field in enumerate(table.fields)
        }
        pq.write_table(
            pa.table(columns), folder / f"{table.name}.parquet", row_group_size=2000
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def costs_json(*prices: object) -> str:
    """Serialize a document's nested costs to JSON, omitting categories whose price is None."""
    category_prices = zip(model.CATEGORIES, prices)
    return json.dumps(
        {
            category: {"precio_promedio_usd": price}
            for category, price in category_prices
            if price is not None
        }
    )


def _to_arrow_array(values: list, type_name: str) -> pa.Array:
    if type_name.startswith("decimal"):
        values = [None if value is None else Decimal(str(value)) for value in values]
    return pa.array(values, _ARROW_TYPES[type_name])
