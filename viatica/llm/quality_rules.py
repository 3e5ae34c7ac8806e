"""Rule-based quality filtering, with results stored in a bitmask ledger.

Texts are scanned once to compute their measurements and set one bit per failed rule. Policies and
ablations are then bitwise operations on the ledger, which is much smaller than the corpus.
This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viatica.llm.frames import runs_to_storage, sanitize_text
from viatica.llm.measurements import measure
from viatica.operators.columns import summarize


@dataclass(frozen=True)
class Rule:
    """A SQL predicate over the columns of ``measure`` that is true when a text fails.

    Stored ledgers depend on ``bit``, so assign a new bit whenever a rule's meaning changes.
    """

    bit: int
    name: str
    fails_if: str


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept only if it passes all of them."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def violations(self) -> Column:
        """Return a ledger row's failure bits for this policy's rules. The query fails if any was not evaluated."""
        was_evaluated = F.col("evaluated_bits").bitwiseAND(self.mask) == self.mask
        error = F.raise_error(
            f"The ledger lacks a rule of policy {self.version}. Add it with reevaluate."
        )
        return F.when(
            was_evaluated, F.col("failure_bits").bitwiseAND(self.mask)
        ).otherwise(error)

    def keeps(self) -> Column:
        return self.violations() == 0


TOO_SHORT = Rule(0, "too_short", "n_words < 50")
REPETITIVE = Rule(1, "repetitive", "100 * n_repeat_words > 50 * n_words")
SYMBOLS = Rule(2, "symbols", "100 * n_symbols > 10 * n_words")
WORD_LENGTH = Rule(
    3, "word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
)
REPEATED_LINES = Rule(4, "repeated_lines", "100 * n_dup_lines > 50 * n_lines")
EXCESSIVE_CAPS = Rule(5, "shouting", "100 * n_capitals > 40 * word_chars")
DIGITS = Rule(6, "digits", "100 * n_digits > 40 * word_chars")
FEW_SENTENCES = Rule(7, "few_sentences", "100 * n_closed_lines < 12 * n_lines")
VERY_LONG = Rule(8, "very_long", "n_words > 100000")

BASE = Policy("base-1", (TOO_SHORT, REPETITIVE))
STANDARD = Policy(
    "standard-1",
    (*BASE.rules, SYMBOLS, WORD_LENGTH, REPEATED_LINES, EXCESSIVE_CAPS, DIGITS),
)
STRICT = Policy("strict-1", (*STANDARD.rules, FEW_SENTENCES, VERY_LONG))
RULES = STRICT.rules


@runs_to_storage
def build_ledger(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the id, measurements and two rule bitmasks for each (``doc_id``, ``text``) row.

    ``failure_bits`` marks the failed rules and ``evaluated_bits`` marks all evaluated rules.
    Null text is treated as empty, so all its counts are zero. Null and duplicate ids pass through,
    other columns are ignored, and empty input produces empty output.
    """
    return _with_rule_bitmasks(
        documents.select("doc_id", measure(sanitize_text())), rules
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag and ``policy`` version. Fails if the ledger is missing any of the policy's rules."""
    return ledger.withColumns({"kept": policy.keeps(), "policy": F.lit(policy.version)})


def reevaluate(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Recompute the ledger's bitmasks for ``rules`` from its stored measurements, without rescanning the texts."""
    return _with_rule_bitmasks(ledger, rules)


def ablate(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """For each rule in a policy, count the failing documents and the documents and words recovered by removing it."""
    metrics = {}
    for rule in policy.rules:
        fails = policy.violations().bitwiseAND(1 << rule.bit) != 0
        sole_failure = policy.violations() == 1 << rule.bit
        metrics[rule.name] = {
            "documents_failed": _sum_if("n_documents", fails),
            "documents_regained": _sum_if("n_documents", sole_failure),
            "words_regained": _sum_if("n_words", sole_failure),
        }
    return summarize(_aggregate_failure_patterns(ledger), "rule", metrics)


def compare_policies(ledger: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Count the documents and words kept by each policy."""
    metrics = {
        policy.version: {
            "documents_kept": _sum_if("n_documents", policy.keeps()),
            "words_kept": _sum_if("n_words", policy.keeps()),
        }
        for policy in policies
    }
    return summarize(_aggregate_failure_patterns(ledger), "policy", metrics)


def keep_passing(documents: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Filter to the rows that pass a policy, keeping all columns. Rows are evaluated independently in one scan."""
    ledger = _with_rule_bitmasks(
        documents.select(F.struct("*").alias("row"), measure(sanitize_text())),
        policy.rules,
    )
    return apply_policy(ledger, policy).filter("kept").select("row.*")


def _with_rule_bitmasks(measurements: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    bits = {rule.bit for rule in rules}
    if len(bits) < len(rules) or not bits <= set(range(63)):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62.")
    failures = (
        F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    )
    evaluated = F.lit(sum(1 << bit for bit in bits)).cast("long")
    return measurements.withColumns(
        {
            "failure_bits": sum(failures, F.lit(0).cast("long")),
            "evaluated_bits": evaluated,
        }
    )


def _aggregate_failure_patterns(ledger: DataFrame) -> DataFrame:
    patterns = ledger.groupBy("failure_bits", "evaluated_bits")
    return patterns.agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )


def _sum_if(column: str, condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))
