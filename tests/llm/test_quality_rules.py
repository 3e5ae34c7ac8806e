import random
import re
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words
from tests.support import assert_same_rows, planned
from viatica.llm import quality_rules as rules
from viatica.llm.queries import quality_verdicts, read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def one_fault_each():
    """Return synthetic texts keyed by the names of the quality rules they fail."""
    rng = random.Random(0)
    valid_text = generate_text(rng, 100)
    return {
        (): valid_text,
        ("too_short",): generate_text(rng, 49),
        ("repetitive",): f"{valid_text} {valid_text}",
        ("symbols",): valid_text.replace(" ", "# "),
        ("word_length",): " ".join(word * 4 for word in words(valid_text)),
        ("repeated_lines",): valid_text + "\nMenu." * 6,
        ("shouting",): valid_text.upper(),
        ("digits",): " ".join(f"{rng.randrange(10**6)}." for _ in range(60)),
        ("few_sentences",): valid_text.replace(".", ""),
        ("too_short", "shouting"): "GOODBYE NOW.",
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "é#", "😀", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
        generate_text(rng, 200_000),
        "spam " * 50_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    ledger_df = rules.build_ledger(documents(spark, texts)).select("doc_id", *COUNTS)
    assert_same_rows(
        ledger_df,
        [(doc_id, *brute_force_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_failure_bitmasks_policies_and_ablations(spark, one_fault_each):
    ledger_df = rules.build_ledger(documents(spark, list(one_fault_each.values())))
    bitmasks = {rule.name: 1 << rule.bit for rule in rules.RULES}
    expected = [
        sum(bitmasks[name] for name in failed_rules) for failed_rules in one_fault_each
    ]
    assert_same_rows(ledger_df.select("doc_id", "failure_bits"), enumerate(expected))
    assert_same_rows(
        rules.apply_policy(ledger_df).filter("kept").select("doc_id"), [(0,), (8,)]
    )

    comparison_df = rules.compare_policies(
        ledger_df, [rules.BASE, rules.STANDARD, rules.STRICT]
    ).drop("words_kept")
    assert_same_rows(comparison_df, [("base-1", 7), ("standard-1", 2), ("strict-1", 1)])
    ablations = {row.rule: row[1:] for row in rules.ablate(ledger_df).collect()}
    assert len(ablations) == len(rules.STANDARD.rules)
    assert ablations["too_short"] == (2, 1, 49)
    assert ablations["shouting"] == (2, 1, 100)
    assert ablations["symbols"] == (1, 1, 100)


def test_new_rule_is_rejected_until_ledger_is_reevaluated(spark):
    ledger_df = rules.build_ledger(documents(spark, ["one", "one two"]))
    policy = rules.Policy("trial-1", (rules.Rule(62, "lone_word", "n_words = 1"),))
    results = (
        rules.apply_policy(ledger_df, policy),
        rules.ablate(ledger_df, policy),
        rules.compare_policies(ledger_df, [policy]),
    )
    for result_df in results:
        with pytest.raises(SparkRuntimeException, match="lacks a rule"):
            result_df.collect()
    verdicts_df = rules.apply_policy(rules.reevaluate(ledger_df, policy.rules), policy)
    assert_same_rows(verdicts_df.select("doc_id", "kept"), [(0, False), (1, True)])
    with pytest.raises(ValueError):
        rules.reevaluate(ledger_df, [rules.TOO_SHORT, rules.TOO_SHORT])


def test_filter_preserves_passing_rows_in_one_scan_without_python_udfs(
    spark, one_fault_each
):
    valid_text = one_fault_each[()]
    docs_df = documents(
        spark, [valid_text, valid_text, valid_text, None, "short"], [1, 1, None, 2, 1]
    )
    filtered_df = rules.keep_passing(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, docs_df.filter(docs_df.text == valid_text))
    assert not re.search("Exchange|Python|Arrow", planned(filtered_df))
    assert planned(filtered_df).count("split(") == 1


def test_handles_empty_input(spark):
    ledger_df = rules.build_ledger(documents(spark, []))
    assert ledger_df.isEmpty()
    assert_same_rows(
        rules.ablate(ledger_df, rules.BASE),
        [("too_short", 0, 0, 0), ("repetitive", 0, 0, 0)],
    )


def test_quality_verdicts_on_sample_data(spark, sample_tables, sample_texts):
    verdicts_df = quality_verdicts(spark, sample_tables)
    counts = map(brute_force_counts, sample_texts)
    expected = [
        (doc_id, *c, c[0] < 50 or 2 * c[4] > c[0]) for doc_id, c in enumerate(counts)
    ]
    assert_same_rows(verdicts_df.select("doc_id", *COUNTS, "base_failed"), expected)
    labelled_df = verdicts_df.join(read_table(spark, sample_tables, "labels"), "doc_id")
    assert labelled_df.filter("kept != (quality = 1 AND NOT base_failed)").isEmpty()
