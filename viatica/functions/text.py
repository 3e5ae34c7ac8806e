"""String helpers for matching names and generating directory names."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: Column | str) -> Column:
    """Normalize case, accents and spacing: ' PERÚ  del Sur' becomes 'peru del sur'.

    Spark has no built-in Unicode decomposition, so this runs as a pandas UDF. Apply it to
    distinct names rather than to documents.
    """

    def normalize_batch(texts: pd.Series) -> pd.Series:
        unaccented = texts.str.normalize("NFD").str.replace(
            "[\u0300-\u036f]", "", regex=True
        )
        return unaccented.str.lower().str.strip(" ").str.replace(" +", " ", regex=True)

    return F.pandas_udf(normalize_batch, "string")(text)


def safe_folder_name(text: Column) -> Column:
    """Return a short ASCII directory name that is safe on case-insensitive or Unicode-normalizing file systems.

    The name is a readable slug followed by a hash of the full value to avoid collisions.
    """
    slug = F.substring(F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), 1, 50)
    digest = F.substring(F.sha2(text, 256), 1, 24)
    return F.coalesce(F.concat(slug, F.lit("-"), digest), F.lit("none"))
