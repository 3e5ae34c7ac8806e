"""Allow or block pages by URL without joining against the rules or blocklist.

A URL's lookup keys are the host suffixes and path prefixes that an entry could match. A Bloom filter
cascade is built against the keys of all pages, so membership tests are exact for those keys.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.llm.bloom_cascade import build_cascade, filter_listed_keys
from viatica.llm.frames import runs_to_storage, sanitize_text
from viatica.scratch import materialize

# Keywords that flag a host as adult, gambling, pharmacy, advertising or abuse.
UNWANTED_WORDS = (
    *("adult", "porn", "xxx"),
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("ads", "adserver"),
    *("malware", "phishing", "spam"),
)
_MAX_SHAPES = 10_000


def parse_urls(pages: DataFrame) -> DataFrame:
    """Return ``page_id`` and each URL's ASCII-lowercased ``host`` and its ``path``. Both are empty without ``://``."""
    host, path = (
        F.regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))


def build_host_blocklist(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Return each distinct ``host`` that contains a keyword delimited by dots, hyphens, underscores or digits."""
    has_keyword = F.arrays_overlap(
        F.split("host", "[-_.0-9]+"), F.lit(list(keywords)).cast("array<string>")
    )
    return parse_urls(pages).filter(has_keyword).select("host").distinct()


@runs_to_storage
def judge_urls(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and a ``verdict`` for each page's ``url``.

    ``rules`` has a ``verdict`` (allow or block), a ``host`` and a ``path`` that is empty or starts with a
    slash. A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest match wins, and block takes precedence on ties. If no rule matches, ``rule`` is null and the page
    is blocked only if ``blocklist`` contains its ``host`` or a parent domain.

    Null URLs and URLs without a host are allowed. Null and duplicate ids pass through, and other columns are
    ignored. Duplicate entries count once, and entries with no host or an unknown verdict are skipped.
    """
    entries = rules.filter("verdict IN ('allow', 'block')").select(
        "verdict", "host", sanitize_text("path").alias("path")
    )
    if blocklist is not None:
        entries = entries.union(blocklist.select(F.lit("listed"), "host", F.lit("")))
    entries = materialize(
        entries.filter("host != ''").withColumn("host", _lower_ascii(F.col("host")))
    )
    urls = parse_urls(pages).withColumn("keys", _url_lookup_keys(entries))
    cascade = build_cascade(
        entries.selectExpr("concat(verdict, ' ', host, path) AS key"), urls
    )

    verdict = "substring_index(key, ' ', 1)"
    rule = "substr(key, instr(key, ' ') + 1)"
    precedence = f"struct({verdict} != 'listed' AS is_rule, length(key), {verdict} AS verdict, {rule} AS rule)"
    return (
        urls.withColumn("keys", filter_listed_keys(pages.sparkSession, cascade, "keys"))
        .withColumn("best", F.expr(f"array_max(transform(keys, key -> {precedence}))"))
        .selectExpr(
            "page_id",
            "host",
            "path",
            "if(best.is_rule, best.rule, NULL) AS rule",
            "if(best.verdict != 'allow', 'block', 'allow') AS verdict",
        )
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_lookup_keys(entries: DataFrame) -> Column:
    """Build a URL's lookup keys, one per distinct entry shape: (verdict, host label count, path length)."""
    shapes = (
        entries.selectExpr("verdict", "size(split(host, '[.]'))", "length(path)")
        .distinct()
        .take(_MAX_SHAPES + 1)
    )
    if len(shapes) > _MAX_SHAPES:
        raise ValueError(f"The lists would give each URL more than {_MAX_SHAPES} keys.")
    keys = (
        "concat('{} ', substring_index(host, '.', -{}), left(path, {}))".format(*shape)
        for shape in shapes
    )
    return F.expr(f"array_distinct(array({', '.join(keys)}))").cast("array<string>")
