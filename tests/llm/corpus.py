"""Small test corpora and simple reference implementations for checking the operators.

All texts are synthetic, including the deliberate edge cases and corrupted ones.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "ku",
    "la",
    "me",
    "ni",
    "po",
    "ru",
    "sa",
    "té",
    "vi",
    "zo",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two  WORDS\n",
    "no\u00a0break\u2003wide\u0085next\x1cfile space",
    "ÉCOLE école İstanbul ΟΔΟΣ e\u0301 \u0301x 😀😀 漢字",
    "nul\x00inside",
    "x" * 30_000,
]
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "size",
        "tokens",
        "kept",
        "n_words",
        "failure_bits",
        "blob",
        "secrets",
        "rules",
        "position",
        "node",
    ),
    *(
        "count",
        "component_id",
        "score",
        "host",
        "keys",
        "payload",
        "length",
        "offset",
        "_key_hash",
        "dotted.name",
    ),
)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random pseudo-words, grouped into sentences and lines."""
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 3, 3, 4))))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with words randomly replaced, inserted or deleted."""
    tokens = words(text)
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randrange(2)
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra columns that test for name collisions. Ids default to 0, 1, ..."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def brute_force_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the lowest node id in each node's connected component, using union-find. Node ids start at 0."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]
