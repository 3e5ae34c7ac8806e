"""Reference definitions of the queries, written in plain DuckDB SQL where possible.

The files are in the ``sql`` directory next to each query's code. They favour readability over
scalability, and the tests validate the Spark jobs against them. A ``{{name}}`` placeholder
expands to another definition as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def list_definition_names(*other_folders: Path) -> set[str]:
    """Return the names of all definitions in this package and in other directories with the same layout."""
    return set(_find_sql_files(other_folders))


def load_definition(name: str, *other_folders: Path) -> str:
    """Return a definition's fully expanded SQL, which reads views named after the ``viatica.model`` tables."""
    sql = _find_sql_files(other_folders)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_definition(match[1], *other_folders)})",
        sql,
    )


@cache
def _find_sql_files(other_folders: tuple[Path, ...]) -> dict[str, Path]:
    return {
        file.stem: file
        for folder in (Path(__file__).parent, *other_folders)
        for file in folder.glob("*/sql/*.sql")
    }
