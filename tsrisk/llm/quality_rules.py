"""Rule-based quality filtering. Texts are scanned once; policies and ablations then use the stored failure bitmask."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.errors import InvalidSettingError
from tsrisk.llm.columns import with_fields
from tsrisk.llm.text_measures import compute_text_metrics


@dataclass(frozen=True)
class Rule:
    """A failure condition on the text metrics. A bit's meaning must never change: to change a threshold, add a new
    rule, so that stored results remain valid."""

    bit: int
    name: str
    fails_when: str

    def __post_init__(self):
        if not 0 <= self.bit < 63:
            raise InvalidSettingError(f"Rule {self.name} needs a bit from 0 to 62.")

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A text is rejected if it fails any of them."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return reduce(operator.or_, (rule.mask for rule in self.rules), 0)

    def rejects(self) -> Column:
        return F.col("failed_bits").bitwiseAND(self.mask) != 0


BASE_RULES = (
    Rule(0, "too_short", "n_words < 10"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
)
JUNK_RULES = (
    Rule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "letterless_words", "100 * n_letterless_words > 30 * n_words"),
    Rule(4, "shouting", "100 * n_capitals > 50 * word_chars"),
    Rule(5, "stuttering", "100 * n_stutters > 30 * n_words"),
    Rule(6, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(7, "control_characters", "100 * n_controls > word_chars"),
)
PROSE_RULES = (
    Rule(8, "under_fifty_words", "n_words < 50"),
    Rule(9, "duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(10, "mostly_digits", "100 * n_digits > 30 * word_chars"),
    Rule(11, "no_sentences", "n_words > 100 * (n_stops + n_exclamations + 1)"),
    Rule(12, "no_function_words", "100 * n_short_words < 5 * n_words"),
)
RULES = BASE_RULES + JUNK_RULES + PROSE_RULES

BASE_POLICY = Policy("1-base", BASE_RULES)
STANDARD_POLICY = Policy("2-standard", BASE_RULES + JUNK_RULES)
STRICT_POLICY = Policy("3-strict", RULES)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Evaluate every rule once on each full `text`, adding the text metrics and the `failed_bits` bitmask.

    All metrics are 0 for a null or empty text, so it fails only the length rules. A value exactly on a threshold
    passes. Rows are evaluated independently, including duplicates. Drop `text` and store the remaining columns for
    use with `apply_policy` and `compute_ablations`.
    """
    if len({rule.bit for rule in rules}) < len(rules):
        raise InvalidSettingError("Each rule needs a bit of its own.")
    bits = (F.when(F.expr(rule.fails_when), rule.mask).otherwise(0) for rule in rules)
    failed_bits = reduce(
        lambda left, right: left.bitwiseOR(right), bits, F.lit(0).cast("long")
    )
    return with_fields(docs, compute_text_metrics("text")).withColumn(
        "failed_bits", failed_bits
    )


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add `policy` (the version), `kept` (whether the row passes) and `failed` (names of the policy rules it fails)."""
    names = [
        F.when(F.col("failed_bits").bitwiseAND(rule.mask) != 0, rule.name)
        for rule in policy.rules
    ]
    failed = F.array_compact(F.array(*names).cast("array<string>"))
    return rule_results.withColumns(
        {"policy": F.lit(policy.version), "kept": ~policy.rejects(), "failed": failed}
    )


def compute_ablations(
    rule_results: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Measure the impact of each rule in each policy, from a single aggregation of `rule_results` by bitmask.

    Returns one row per `policy` and `rule`, with the documents kept by the full policy (`n_kept`), the documents that
    fail the rule (`n_failed`), and the documents and words recovered by dropping only that rule (`n_regained`,
    `words_regained`). `always_with_bits` and `ever_with_bits` mark the policy's other rules failed by all or any of
    the documents that fail this rule, respectively; both are null if no document fails it.
    """
    bitmask_counts = rule_results.groupBy("failed_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule.name).alias("rule"),
            F.col("failed_bits").bitwiseAND(policy.mask).alias("against"),
            F.lit(rule.mask).cast("long").alias("mask"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return (
        bitmask_counts.select("docs", "words", F.inline(F.array(*policy_rules)))
        .groupBy("policy", "rule")
        .agg(
            F.expr("sum(if(against = 0, docs, 0)) AS n_kept"),
            F.expr("sum(if(against & mask != 0, docs, 0)) AS n_failed"),
            F.expr("sum(if(against = mask, docs, 0)) AS n_regained"),
            F.expr("sum(if(against = mask, words, 0)) AS words_regained"),
            F.expr(
                "bit_and(against ^ mask) FILTER (WHERE against & mask != 0) AS always_with_bits"
            ),
            F.expr(
                "bit_or(against ^ mask) FILTER (WHERE against & mask != 0) AS ever_with_bits"
            ),
        )
    )
