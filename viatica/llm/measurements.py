"""Text statistics computed with built-in Spark expressions and no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from viatica.llm.frames import WORD_PATTERN

_WINDOW_SIZE = 3


def measure(text: Column) -> Column:
    """Return a generator expression for ``select`` that emits one row of ``long`` statistics per non-null text.

    Columns: ``n_words``, ``n_distinct_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters in ``#*$%&|<>``), ``n_capitals``, ``n_digits``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier line), ``n_closed_lines`` (lines ending in terminal
    punctuation) and ``n_repeat_words`` (words covered by a repeated trigram).

    Spark doesn't push filters on these columns below the generator, so they are computed once however they are used.
    """
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN.removesuffix("+"))
    )
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    parsed = F.struct(text.alias("text"), words.alias("words"), lines.alias("lines"))
    return F.inline(
        F.transform(
            F.array(parsed),
            lambda doc: _text_counts(doc["text"], doc["words"], doc["lines"]),
        )
    )


def _text_counts(text: Column, words: Column, lines: Column) -> Column:
    last_chars = F.transform(
        lines, lambda line: F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1))
    )
    counts = {
        "n_words": F.size(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_closed_lines": F.size(
            F.filter(last_chars, lambda char: char.isin(*'.!?"”»。'))
        ),
        "n_repeat_words": F.when(
            F.size(words) > _WINDOW_SIZE, _repeated_words(words)
        ).otherwise(0),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _repeated_words(words: Column) -> Column:
    """Count words in repeated windows, sorting by hash to find candidates and comparing only those as text."""

    def encode_window(start: Column) -> Column:
        return (
            F.shiftleft(
                F.hash(*(words[start + i] for i in range(_WINDOW_SIZE))).cast("long"),
                32,
            )
            + start
        )

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *(words[start + i] for i in range(_WINDOW_SIZE))),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                F.lit(_WINDOW_SIZE), start - F.get(starts, index - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_SIZE), encode_window
    )
    candidates = _filter_duplicates_by_key(keys, lambda key: F.shiftright(key, 32))
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, decode_window), lambda window: window["col1"]
    )
    return _evaluate_once(F.sort_array(duplicates["start"]), count_covered_words)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' primary sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: (key(item) == key(F.get(sorted_items, index - 1)))
            | (key(item) == key(F.get(sorted_items, index + 1))),
        )

    return _evaluate_once(F.sort_array(items), keep_adjacent_duplicates)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so lambdas that use it don't recompute it per element."""
    return F.transform(F.array(value), func)[0]
