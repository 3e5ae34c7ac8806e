"""Tests for reading real CSV and JSON files. The malformed lines in these tests are synthetic."""

import csv
import json
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_matches_sql, assert_same_rows, settings
from tests.writing import read_rows, write_tables
from viatica.definitions import load_definition
from viatica.model import BIG_MAC_DOCUMENTS, COST_DOCUMENTS, CSV_LINES, JSON_LINES
from viatica.operators.constraints import ConstraintError
from viatica.operators.json_objects import MAX_DEPTH, extract_fields
from viatica.sources.csv_lines import (
    BAD_COST_LINES,
    STAGED_COSTS,
    load_cost_lines,
    load_whole_cost_files,
)
from viatica.sources.documents import (
    BAD_DOCUMENT_LINES,
    DocumentSource,
    export_quarantine_table,
    document_schema_profile,
    extract_collections,
    load_document_lines,
    read_export,
    with_prices,
)
from viatica.sources.files import read_csv_delivery, read_lines, read_tagged_lines
from viatica.sources.store import Store
from viatica.tables import Table, fields_of_type

PAIR_TABLE = Table("pair", fields_of_type("string", "a", "b"))


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path):
    files = {
        "a.txt": [f"línea {n}" if n % 7 else "" for n in range(1, 2000)],
        "b.txt": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        lines_df = read_lines(spark, str(tmp_path)).selectExpr(
            "substring_index(archivo, '/', -1)", "num_linea", "texto"
        )
        assert_same_rows(
            lines_df,
            [
                (name, n, text)
                for name, lines in files.items()
                for n, text in enumerate(lines, 1)
            ],
        )


def test_tagged_lines_preserve_position_and_text(spark, tmp_path):
    (tmp_path / "feed").write_text(
        "a%09b.csv\t9\t100%25%0A%2509\nc\t2\t\n", encoding="utf-8"
    )
    assert_same_rows(
        read_tagged_lines(spark, str(tmp_path)),
        [("a\tb.csv", 9, "100%\n%09"), ("c", 2, "")],
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_fields_are_mapped_by_position_and_preserved_verbatim(
    spark, tmp_path, multiline
):
    valid_lines = {',""': (None, ""), '" x ","say ""y"", \\"': (" x ", 'say "y", \\')}
    valid_lines |= {"#c, d ": ("#c", " d "), ",": (None, None)}
    errors_by_line = dict.fromkeys(["1", "1,2,3", ""], "wrong number of cells")
    errors_by_line |= dict.fromkeys(
        ['1,Al"fa', '2,"Be"ta', '3,"5', '4,"6'], "broken quotes"
    )
    lines = [*errors_by_line, *valid_lines]
    (tmp_path / "pairs.csv").write_bytes("\r\n".join(["b,a", *lines]).encode())
    records_df = read_csv_delivery(spark, str(tmp_path), PAIR_TABLE, multiline).select(
        "num_linea", "texto", "a", "b", "flaw"
    )
    expected = [
        (n, line, *valid_lines.get(line, (None, None)), errors_by_line.get(line))
        for n, line in enumerate(lines, 2)
    ]
    assert_same_rows(records_df, expected)


def test_quoted_line_breaks_are_preserved_across_splits(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        tuple("".join(rng.choices('ab,"\n\r', k=rng.randrange(1, 6))) for _ in "ab")
        for _ in range(2000)
    ]
    with open(tmp_path / "pairs.csv", "w", newline="") as file:
        csv.writer(file).writerows([("a", "b"), *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        records_df = read_csv_delivery(spark, str(tmp_path), PAIR_TABLE, multiline=True)
        assert records_df.orderBy("num_linea").select("a", "b").collect() == rows


def test_raw_cost_lines_are_staged_or_quarantined(spark, any_tables):
    lines_df = Store(spark, any_tables).read(CSV_LINES)
    store = Store(spark)
    parsed_df = load_cost_lines(lines_df, store)
    assert_matches_sql(parsed_df, load_definition("parsed_cost_lines"), any_tables)
    invalid_df = lines_df.join(
        parsed_df.filter("status != 'ok'").select("archivo", "num_linea", "status"),
        ["archivo", "num_linea"],
    )
    assert_same_rows(store.read(BAD_COST_LINES), invalid_df)


def test_one_invalid_field_rejects_the_whole_file(spark, tmp_path):
    (tmp_path / "good.csv").write_text("header\nx,Sur,Alfa,1,1.005,,,\n")
    (tmp_path / "bad.csv").write_text(
        "header\nx,Sur,Cora,1,1,1,1,1\nx,Sur,Duna,1,1,1,1,n/d\n\n"
    )
    store = Store(spark)
    file_summary_df = load_whole_cost_files(
        read_lines(spark, str(tmp_path)), store
    ).drop("archivo")
    assert_same_rows(file_summary_df, [(1, 0, None, True, 1), (3, 2, 3, False, 0)])
    assert store.read(STAGED_COSTS).select(
        "pais", "costo_bajo_hospedaje"
    ).collect() == [("Alfa", Decimal("1.01"))]


def test_document_lines_are_flattened_or_quarantined(spark, any_tables):
    lines_df = Store(spark, any_tables).read(JSON_LINES)
    store = Store(spark)
    documents_df = load_document_lines(lines_df, store)
    assert_matches_sql(
        documents_df,
        f"SELECT * EXCLUDE (doc_id) FROM ({load_definition('parsed_document_lines')})",
        any_tables,
    )
    invalid_df = lines_df.join(documents_df, ["archivo", "num_linea"], "left_anti")
    assert_same_rows(
        store.read(BAD_DOCUMENT_LINES), invalid_df.selectExpr("*", "'no JSON object'")
    )


def test_extract_fields_accepts_only_a_single_valid_json_object(spark):
    valid_cases = {
        ' {"s":"x", "a":{"n":-1.5e1}} ': ("x", -15.0),
        '{"\\u0061":{"n":1}, "s":"\\u00e9"}': ("é", 1.0),
        '{"a":{"n":1,"n":1}, "s":"x", "s":"x"}': ("x", 1.0),
        '{"a":{"n":"1"}, "s":"1"}': ("1", None),
        '{"a":{"n":"NaN"}, "s":""}': ("", None),
        '{"s":1, "a":{"n":1}}': (None, 1.0),
        '{"s":{"k":{"d":1,"d":2},"a":3}, "a":{"n":1}}': (None, 1.0),
        '{"a":[{"n":1}], "s":"x"}': ("x", None),
        '{"A":{"n":1}, "S":"x"}': (None, None),
    }
    invalid_cases = [
        '{"a":{"n":1,}, "s":"x"}',
        '{"a":{"n":NaN}}',
        '{"a":{"n":01}}',
        "{'s':'x'}",
        '{"s":"x"}}',
        '{"s":"x"},{"s":"y"}',
        '{"s":"x"},',
        '{"s":"x"',
        '{"s":"x\ty"}',
        '{"z":"\\q", "s":"x"}',
        '{"s":"x"} // note',
        '[{"s":"x"}]',
        "null",
        "",
        None,
        '{"s":"x"}],"more":[1',
        '{"s":"x"}],"closed":true}',
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in (*valid_cases, *invalid_cases)], "text string"
    )
    expected = [
        *((text, True, *values) for text, values in valid_cases.items()),
        *((text, False, None, None) for text in invalid_cases),
    ]
    assert_same_rows(
        extract_fields(texts_df, "text", {"n": ("a", "n")}, {"s": ("s",)}), expected
    )


def test_schema_profile_matches_python_traversal(spark, any_tables):
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }

    def iter_fields(obj, path=()):
        for name, value in obj.items():
            yield ".".join((*path, name)), json_types.get(type(value), "null")
            if isinstance(value, dict):
                yield from iter_fields(value, (*path, name))

    def try_parse_json(text):
        try:
            return json.loads(text)
        except ValueError:
            return None

    parsed_lines = {
        (row["archivo"], row["num_linea"]): try_parse_json(row["texto"])
        for row in read_rows(any_tables, "lineas_json")
    }
    documents = [
        document for document in parsed_lines.values() if isinstance(document, dict)
    ]
    counts = Counter(
        field for document in documents for field in set(iter_fields(document))
    )
    assert_same_rows(
        document_schema_profile(spark, any_tables),
        [(*field, n, n / len(documents)) for field, n in counts.items()],
    )


def test_collections_are_extracted_from_any_data_source(spark, tmp_path):
    costs = {"comida": {"precio_promedio_usd": 7.5}}
    exports = {
        COST_DOCUMENTS: [
            {
                "_id": "a",
                "país": "Alfa",
                "población": 12.0,
                "región": "N1",
                "costos_diarios_estimados_en_dólares": costs,
            },
            {
                "_id": "b",
                "población": "many",
                "país": "Cora",
                "costos_diarios_estimados_en_dólares": "n/a",
            },
        ],
        BIG_MAC_DOCUMENTS: [
            {"_id": "c", "país": "Alfa", "precio_big_mac_usd": 4, "moneda": "USD"}
        ],
    }
    for collection, documents in exports.items():
        (tmp_path / collection.name).write_text("\n".join(map(json.dumps, documents)))
    json_source = DocumentSource("json", {"path": f"{tmp_path}/{{collection}}"})
    columns = "collection", "pais", "poblacion", "region", "comida", "precio_big_mac"
    flattened_df = extract_collections(spark, json_source).select(*columns)
    costs = [
        (COST_DOCUMENTS.name, "Alfa", 12, "N1", 7.5, None),
        (COST_DOCUMENTS.name, "Cora", None, None, None, None),
    ]
    assert_same_rows(
        flattened_df, [*costs, (BIG_MAC_DOCUMENTS.name, "Alfa", None, None, None, 4.0)]
    )
    assert json_source.read(spark, BIG_MAC_DOCUMENTS).collect() == [
        ("c", "Alfa", 4.0, None, None)
    ]

    spark.sql("SELECT 'Duna' AS `país`, 2D AS precio_big_mac_usd").write.orc(
        f"{tmp_path}/other"
    )
    orc_source = DocumentSource("orc", {"path": f"{tmp_path}/other"})
    assert orc_source.read(spark, BIG_MAC_DOCUMENTS).collect() == [
        (None, "Duna", 2.0, None, None)
    ]


def test_read_export_parses_strictly(spark, tmp_path):
    documents = [
        '{"_id": "a", "país": "Old", "capital": "Capa"}',
        '{"_id": "a", "país": 5, "capital": ["Capa"], "población": 2.5, "observado_en": "2024-01-02T03:04:05"}',
        '{"_id": 7, "país": "Twice", "población": 1e19, "observado_en": "soon"}',
        '{"_id": 7, "país": "Twice", "población": -0.5}',
    ]
    invalid_lines = ['{"_id": "a", "país"', '[{"país": "A"}, {"país": "B"}]', ""]
    (tmp_path / "export.jsonl").write_text(
        "\n".join(documents + invalid_lines) + "\n", encoding="utf-8"
    )
    with pytest.raises(ConstraintError):
        read_export(spark, str(tmp_path), COST_DOCUMENTS)

    quarantine_store = Store(spark)
    documents_df = read_export(spark, str(tmp_path), COST_DOCUMENTS, quarantine_store)
    assert_same_rows(
        documents_df.select("pais", "capital", "poblacion", "observado_en"),
        [
            (None, None, 3, datetime(2024, 1, 2, 3, 4, 5)),
            ("Twice", None, None, None),
            ("Twice", None, -1, None),
        ],
    )
    quarantined_df = quarantine_store.read(export_quarantine_table(COST_DOCUMENTS))
    assert_same_rows(
        quarantined_df.select("num_linea", "texto"), enumerate(invalid_lines, 5)
    )


def test_excessive_nesting_depth_is_reported(spark, tmp_path):
    def make_nested_json(depth):
        return '{"a":' * depth + "1" + "}" * depth

    texts = [
        make_nested_json(MAX_DEPTH),
        make_nested_json(MAX_DEPTH + 1),
        '{"in a string, and cut": "' + "{" * 5000,
    ]
    rows = [("export", line_number, text) for line_number, text in enumerate(texts)]
    lines_df = spark.createDataFrame(rows, JSON_LINES.schema)
    store = Store(spark)
    assert load_document_lines(lines_df, store).count() == 1
    reasons_df = store.read(BAD_DOCUMENT_LINES).select("num_linea", "reason")
    assert_same_rows(reasons_df, [(1, "nested too deeply"), (2, "no JSON object")])
    with pytest.raises(PySparkException, match="levels deep"):
        with_prices(lines_df.selectExpr("texto AS costos_diarios")).collect()

    profile_df = document_schema_profile(
        spark, write_tables(tmp_path / "deep", lineas_json=rows)
    )
    assert profile_df.filter("path = 'a'").collect() == [("a", "object", 2, 1.0)]
    with pytest.raises(PySparkException, match="too deeply"):
        document_schema_profile(
            spark,
            write_tables(
                tmp_path / "deeper",
                lineas_json=[("export", 1, make_nested_json(30_000))],
            ),
        )
