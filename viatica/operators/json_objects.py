"""Strict parsing of JSON with varying schemas, where one mistyped field does not invalidate the document."""

from __future__ import annotations

import json
import operator
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.session import register_pickle_by_value
from viatica.sizing import repartition_small_input

register_pickle_by_value(__name__)

Paths = Mapping[str, Sequence[str]]

# Spark's parser is limited to 1,000 nesting levels, and the envelopes below use two of them.
MAX_DEPTH = 998

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}
_NON_STRING_JSON_PATTERN = r'\A([\[{"]|(true|false|[-+.0-9Ee]+)\z)'
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def extract_fields(
    df: DataFrame, json_col: str, number_paths: Paths, string_paths: Paths | None = None
) -> DataFrame:
    """Add ``is_object`` and a column for each JSON number or string, given as ``{column: path}``.

    A field that is missing, has another JSON type or has a non-object parent is null, without affecting
    the others. All fields are null unless the input is exactly one valid JSON object. They are also null
    if it is nested too deeply to parse (see ``is_too_deep``).
    """
    string_paths = string_paths or {}
    leaf_types = dict.fromkeys(
        map(tuple, number_paths.values()), "double"
    ) | dict.fromkeys(map(tuple, string_paths.values()), "string")
    # Exploding a single-element array stops Spark from inlining the parse into every downstream filter and column.
    parsed_df = repartition_small_input(df).withColumn(
        "_document",
        F.explode(_parse_strictly(json_col, _build_struct_type(leaf_types))),
    )
    return parsed_df.select(
        *df.columns,
        F.expr("_document IS NOT NULL AS is_object"),
        *(
            _null_unless_string(_get_nested_field(path), json_col, path).alias(name)
            for name, path in string_paths.items()
        ),
        *(_get_nested_field(path).alias(name) for name, path in number_paths.items()),
    )


def is_too_deep(json_col: str) -> Column:
    """Check whether the input starts as a JSON object and nests beyond ``MAX_DEPTH``, so Spark cannot parse it."""
    brackets = F.split(
        F.regexp_replace(json_col, r"""(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++""", ""),
        "",
    )

    def update_depth(depth: Column, bracket: Column) -> Column:
        return (
            F.when(depth > MAX_DEPTH, depth)
            .when(bracket.isin("{", "["), depth + 1)
            .otherwise(depth - 1)
        )

    may_exceed_depth = (F.octet_length(json_col) > 2 * MAX_DEPTH) & F.col(
        json_col
    ).rlike(r"\A\s*\{")
    return F.when(
        may_exceed_depth, F.aggregate(brackets, F.lit(0), update_depth) > MAX_DEPTH
    ).otherwise(False)


def profile_fields(df: DataFrame, json_col: str, id_cols: Sequence[str]) -> DataFrame:
    """Return ``n_documents`` for each dotted ``path`` and ``json_type``. The null path counts all objects.

    Rows with the same ``id_cols`` count once. Spark's JSON functions cannot recurse to an arbitrary depth, so
    documents are grouped by inferred schema and one example per group is traversed in Python. A document whose
    schema cannot be inferred forms its own group. One nested too deeply even for Python fails the job.
    """
    # The envelope only parses with its two members if the input is exactly one JSON value.
    envelope = F.concat(
        F.lit('{"item":'), json_col, F.lit(f',"{uuid.uuid4().hex}":0}}')
    )
    schema_key = F.concat(
        F.lit("shape "), F.schema_of_variant(F.try_parse_json(envelope))
    )
    hashed_df = df.withColumn(
        "_shape",
        F.unhex(F.md5(F.coalesce(schema_key, F.concat(F.lit("text "), json_col)))),
    )
    schema_counts_df = (
        hashed_df.select(*id_cols, "_shape").distinct().groupBy("_shape").count()
    )
    examples_df = (
        hashed_df.groupBy("_shape")
        .agg(F.first(json_col).alias("example"))
        .join(schema_counts_df, "_shape")
    )
    field_counts_df = examples_df.select("example", "count").mapInPandas(
        _count_fields, "path string, json_type string, n bigint"
    )
    return field_counts_df.groupBy("path", "json_type").agg(
        F.sum("n").alias("n_documents")
    )


def _parse_strictly(json_col: str, struct_type: str) -> Column:
    """Return a single-element array holding the parsed object, or holding null for any other input.

    Spark stops reading after the first value, so the input is wrapped in an envelope that makes trailing
    content an error. A corrupt record can then mean either invalid syntax or just a type mismatch, and
    an unmatched ']' may have closed the envelope's array. Only these ambiguous inputs are parsed
    again, in an envelope without an array, which resolves both cases.
    """

    def parse_in_envelope(prefix: str, suffix: str, fields_ddl: str = "") -> Column:
        envelope = F.concat(F.lit(prefix), json_col, F.lit(suffix))
        return F.from_json(
            envelope,
            f"{fields_ddl} closed boolean, trouble string",
            _STRICT_JSON_OPTIONS,
        )

    def extract_single_object(parsed: Column) -> Column:
        is_unambiguous = F.isnull(parsed["trouble"]) & ~F.contains(json_col, F.lit("]"))
        is_well_formed = is_unambiguous | F.isnull(
            parse_in_envelope('{"item":', ',"closed":true}')["trouble"]
        )
        return F.when(
            parsed["closed"] & (F.size(parsed["items"]) == 1) & is_well_formed,
            F.get(parsed["items"], 0),
        )

    return F.transform(
        F.array(
            parse_in_envelope(
                '{"items":[', '],"closed":true}', f"items array<{struct_type}>,"
            )
        ),
        extract_single_object,
    )


def _get_nested_field(path: Sequence[str]) -> Column:
    return F.expr(".".join(f"`{name}`" for name in ("_document", *path)))


def _null_unless_string(value: Column, json_col: str, path: Sequence[str]) -> Column:
    """Null out non-strings. Spark coerces any JSON value to a string, so ambiguous values need a type check."""
    variant_value = reduce(
        operator.getitem,
        path,
        F.from_json(json_col, _build_struct_type({tuple(path): "variant"})),
    )
    return F.when(
        ~value.rlike(_NON_STRING_JSON_PATTERN)
        | (F.schema_of_variant(variant_value) == "STRING"),
        value,
    )


def _build_struct_type(leaf_types: Mapping[tuple[str, ...], str]) -> str:
    fields = []
    for name in dict.fromkeys(path[0] for path in leaf_types):
        nested_types = {
            path[1:]: data_type
            for path, data_type in leaf_types.items()
            if path[0] == name
        }
        fields.append(
            f"`{name}`: {nested_types.get(()) or _build_struct_type(nested_types)}"
        )
    return f"struct<{', '.join(fields)}>"


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    for batch in batches:
        counts: Counter = Counter()
        for text, n_documents in batch.dropna().itertuples(index=False):
            if not text.lstrip().startswith("{"):
                continue
            try:
                counts.update(
                    dict.fromkeys(
                        _collect_typed_paths(decoder.decode(text)), n_documents
                    )
                )
            except RecursionError:
                raise RecursionError(
                    f"A document is nested too deeply to profile: {text[:80]}"
                ) from None
            except ValueError:
                continue
        # A Unicode escape can leave a lone surrogate in a field name, which UTF-8 cannot encode.
        yield pd.DataFrame(
            [
                (path and path.encode(errors="replace").decode(), json_type, n)
                for (path, json_type), n in counts.items()
            ],
            columns=["path", "json_type", "n"],
        )


def _collect_typed_paths(document: dict) -> set[tuple[str | None, str]]:
    typed_paths: set[tuple[str | None, str]] = {(None, "object")}
    stack = [("", document)]
    while stack:
        prefix, members = stack.pop()
        for name, value in members.items():
            typed_paths.add((prefix + name, _JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                stack.append((f"{prefix}{name}.", value))
    return typed_paths


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")
