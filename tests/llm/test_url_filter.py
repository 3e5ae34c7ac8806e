"""Tests for URL filtering. All hostnames in this file are fictitious."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows
from viatica.llm.bloom_cascade import build_cascade
from viatica.llm.queries import URL_RULES, read_table, url_verdicts
from viatica.llm.url_filter import build_host_blocklist, judge_urls


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def make_rules_df(spark, rules):
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def brute_force_verdict(url, rules, blocklist):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)

    def matches_domain(domain):
        return f".{host}".endswith(f".{domain}")

    matching_rules = [
        (len(h + p), verdict, h + p)
        for verdict, h, p in rules
        if matches_domain(h) and path.startswith(p)
    ]
    _, verdict, rule = max(
        matching_rules,
        default=(0, "block" if any(map(matches_domain, blocklist)) else "allow", None),
    )
    return host, path, rule, verdict


def test_bloom_cascade_is_compact_and_exact_for_known_keys(spark):
    members_df = spark.range(0, 120_000, 5).selectExpr("string(id) AS key")
    universe_df = spark.range(100_000).selectExpr(
        "array(string(id), 'in every row') AS keys"
    )
    cascade = build_cascade(members_df, universe_df)
    keys = [*range(100_000), *range(100_000, 120_000, 5)]
    is_member = cascade.contains(pa.array([*map(str, keys), "in every row"]))
    assert is_member.tolist() == [*(key % 5 == 0 for key in keys), False]
    assert len(cascade.levels) >= 3
    assert cascade.n_bytes < 2 * 24_000
    with pytest.raises(ValueError, match="more than"):
        build_cascade(members_df, universe_df, max_bytes=1000)


def test_verdicts_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host():
        return ".".join(
            [
                *rng.choices(["a", "b", "ab", "example"], k=rng.randrange(1, 5)),
                rng.choice(["com", "org"]),
            ]
        )

    paths = ["", "/", "/en", "/en/", "/en/x", "/de/", "/DE/", "/fr/é😀", "/a b"]
    rules = [
        *URL_RULES,
        *(
            (rng.choice(["allow", "block"]), f"a.{generate_host()}", rng.choice(paths))
            for _ in range(150)
        ),
    ]
    blocklist = [f"b.{generate_host()}" for _ in range(30)]
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "x://NET/",
        "http://a.net",
        "http://a.net?/",
        "http://internet/",
    ]
    urls += [
        "http://É.Example.NET/en/#/x",
        "a?b=http://x.net/://y.org/fr/",
        "http://u@a.net:80/",
        "http://a.net/\nb",
    ]
    urls += ["http://" + "a." * 50_000 + "net/" + "x" * 100_000]
    urls += [
        f"https://{generate_host()}{rng.choice(paths)}{rng.choice(['', '?q=/en/', '#top'])}"
        for _ in range(2000)
    ]
    rows = [*enumerate(urls), (4, urls[4]), (None, urls[4])]
    blocklist_df = spark.createDataFrame(
        [(host,) for host in [*blocklist, None, ""]], "host string"
    )
    verdicts_df = judge_urls(
        pages(spark, rows), make_rules_df(spark, rules), blocklist_df
    )
    assert_same_rows(
        verdicts_df,
        [
            (page_id, *brute_force_verdict(url, rules, blocklist))
            for page_id, url in rows
        ],
    )


def test_host_blocklist_matches_whole_words_only(spark):
    urls = [
        "http://Best-Casino7.example/",
        "http://roads.example/casino",
        "http://ads.example",
        None,
    ]
    blocklist_df = build_host_blocklist(pages(spark, list(enumerate(urls))))
    assert_same_rows(blocklist_df, [("best-casino7.example",), ("ads.example",)])


def test_handles_empty_pages_or_rules(spark):
    assert judge_urls(pages(spark, []), make_rules_df(spark, URL_RULES)).isEmpty()
    verdicts_df = judge_urls(
        pages(spark, [(1, "http://a.net/")]), make_rules_df(spark, [])
    )
    assert_same_rows(verdicts_df, [(1, "a.net", "/", None, "allow")])


def test_url_verdicts_on_sample_data(spark, sample_tables):
    pages_df = read_table(spark, sample_tables, "pages")
    blocklist = [row.host for row in build_host_blocklist(pages_df).collect()]
    expected = [
        (row.page_id, *brute_force_verdict(row.url, URL_RULES, blocklist))
        for row in pages_df.collect()
    ]
    assert_same_rows(url_verdicts(spark, sample_tables), expected)
