import random
import re
from collections import Counter

import pytest

from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    assert_conflicting_columns_preserved,
    random_words,
    split_on_whitespace,
    read_parquet_rows,
    with_conflicting_columns,
)
from tsrisk.errors import InvalidSettingError
from tsrisk.llm.quality_rules import (
    POLICIES,
    STRICT_POLICY,
    Rule,
    compute_ablations,
    apply_policy,
    evaluate_rules,
)
from tsrisk.llm.queries import quality_rule_ablations, quality_rule_verdicts

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_metrics(text):
    words = tuple(split_on_whitespace(text))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(words[i : i + 5] for i in range(len(words) - 4))
    repeated_positions = {
        i + n
        for i in range(len(words) - 4)
        if ngram_counts[words[i : i + 5]] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(6)
    texts = [
        "".join(
            rng.choices(
                ["a ", "A ", "é#", "\n", "\r\n", " ", "b "], k=rng.randint(1, 60)
            )
        )
        for _ in range(200)
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(
            spark,
            [(None, text) for text in [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]],
        )
    )
    rows = evaluate_rules(docs_df.withColumn("N_WORDS", docs_df.text)).collect()
    assert len(rows) == 200 + 2 * len(EDGE_CASE_TEXTS)
    assert [tuple(row[name] for name in METRICS) for row in rows] == [
        brute_force_metrics(row.text) for row in rows
    ]
    assert_conflicting_columns_preserved(rows)


def test_policies_apply_to_rule_results_without_text_column(spark):
    words = random_words(1, 50)
    words_at_threshold = words[:45] + words[:5]
    texts = [
        words,
        words[:9],
        words[:10],
        words_at_threshold,
        words_at_threshold[:20] + words[:5],
        [w.upper() for w in words],
    ]
    rule_results_df = evaluate_rules(
        make_docs_df(spark, enumerate([*map(" ".join, texts), None]))
    ).drop("text")
    assert [
        failed
        for _, failed in collect_sorted_tuples(
            apply_policy(rule_results_df), "doc_id", "failed"
        )
    ] == [
        [],
        ["too_short"],
        [],
        [],
        ["repeated_phrases"],
        ["shouting"],
        ["too_short"],
    ]
    assert collect_sorted_tuples(
        apply_policy(rule_results_df, STRICT_POLICY).where("kept"), "doc_id"
    ) == [(0,), (3,)]


def test_handles_empty_table_and_rejects_duplicate_rule_bits(spark):
    assert compute_ablations(evaluate_rules(make_docs_df(spark, []))).collect() == []
    with pytest.raises(InvalidSettingError):
        evaluate_rules(
            make_docs_df(spark, []), [Rule(1, "a", "true"), Rule(1, "b", "true")]
        )


def test_jobs_match_brute_force_and_agree_with_labels(spark, medium_data):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(medium_data, "documents")
    }
    verdicts = {
        row.doc_id: row for row in quality_rule_verdicts(spark, medium_data).collect()
    }
    assert verdicts.keys() == texts.keys()
    for row in verdicts.values():
        assert tuple(row[name] for name in METRICS) == brute_force_metrics(
            texts[row.doc_id]
        )
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.kept and row.base_failed)
    labelled = [
        (verdicts[row["doc_id"]], row["quality"])
        for row in read_parquet_rows(medium_data, "labels")
    ]
    assert sum(
        row.kept != label for row, label in labelled if not row.base_failed
    ) <= 0.01 * len(labelled)

    def get_passing_word_counts(mask):
        return [row.n_words for row in verdicts.values() if not row.failed_bits & mask]

    expected = []
    for policy, rule in (
        (policy, rule) for policy in POLICIES for rule in policy.rules
    ):
        baseline = get_passing_word_counts(policy.mask)
        ablated = get_passing_word_counts(policy.mask - rule.mask)
        n_failed = len(texts) - len(get_passing_word_counts(rule.mask))
        expected.append(
            (
                policy.version,
                rule.name,
                len(baseline),
                n_failed,
                len(ablated) - len(baseline),
                sum(ablated) - sum(baseline),
            )
        )
    assert [
        row[:6]
        for row in collect_sorted_tuples(quality_rule_ablations(spark, medium_data))
    ] == sorted(expected)
