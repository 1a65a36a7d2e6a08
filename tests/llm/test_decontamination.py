"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    assert_conflicting_columns_preserved,
    fold,
    read_parquet_rows,
    with_conflicting_columns,
)
from tsrisk.errors import InvalidSettingError
from tsrisk.llm.decontamination import ContaminationThresholds, decontaminate
from tsrisk.llm.queries import benchmark_overlap
from tsrisk.llm.suffix_automaton import SuffixAutomaton
from tsrisk.sources.tables import create_local_table


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text)))


def build_ngram_index(items, width):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram_index.setdefault(words[start : start + width], set()).update(
                {str(item_id)} - {"None"}
            )
    return ngram_index


def brute_force_overlap(text, ngram_index):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for width in set(map(len, ngram_index)):
        for start in range(len(words) - width + 1):
            if (item_ids := ngram_index.get(words[start : start + width])) is not None:
                matched_positions.update(range(start, start + width))
                matched_ids |= item_ids
    return len(words), len(matched_positions), sorted(matched_ids)


def make_benchmark_df(spark, items):
    return create_local_table(spark, items, "item_id long, text string")


SYMBOLS_STRATEGY = st.lists(st.integers(0, 2), min_size=1, max_size=12)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(SYMBOLS_STRATEGY, st.integers(1, 5)), max_size=4),
    st.lists(st.integers(-1, 2), max_size=30),
)
def test_suffix_automaton_finds_all_ngrams_and_longest_match(items, stream):
    sequences = [seq for seq, _ in items]
    widths = [min(width, len(seq)) for seq, width in items]
    substrings = [
        {tuple(seq[a:b]) for b in range(len(seq) + 1) for a in range(b)}
        for seq in sequences
    ]
    all_substrings = set().union(*substrings)
    expected = {
        (
            stop - width,
            stop,
            max(
                stop - i for i in range(stop) if tuple(stream[i:stop]) in all_substrings
            ),
            seq_idx,
        )
        for seq_idx, width in enumerate(widths)
        for stop in range(width, len(stream) + 1)
        if tuple(stream[stop - width : stop]) in substrings[seq_idx]
    }
    assert sorted(SuffixAutomaton(sequences, widths).scan(stream)) == sorted(expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150])
def test_matches_brute_force_on_edge_cases_and_removes_all_overlap(spark, shard_bytes):
    rng = random.Random(1)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "c", "é", "7"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [
        *((n % 11, random_text(rng.randint(3, 14))) for n in range(14)),
        (None, "ONE"),
        (20, None),
        (21, "?!"),
        (22, ""),
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(random_text(rng.randint(1, 80)) for _ in range(150))]
        ),
        (None, items[0][1]),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows + rows[-3:]))
    actual = decontaminate(
        docs,
        make_benchmark_df(spark, items + items[:2]),
        ContaminationThresholds(match_words=5),
        shard_bytes,
    ).collect()
    ngram_index = build_ngram_index(items, 5)
    assert len(actual) == len(rows) + 3 and sum(row.n_hit > 0 for row in actual) > 50
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_overlap(
            row.text, ngram_index
        )
        assert brute_force_overlap(row.clean_text, ngram_index)[:2] == (
            row.n_words - row.n_hit + len(row.hit_spans),
            0,
        )
        assert (row.clean_text == row.text) == (row.n_hit == 0)


def test_length_and_coverage_thresholds(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "What is the capital of Freedonia?")])
    docs = make_docs_df(
        spark,
        [
            (1, "We asked: THE capital, of course, matters to us."),
            (2, "Is the capital?"),
            (3, "The capital"),
        ],
    )
    result_df = decontaminate(
        docs, benchmark_df, ContaminationThresholds(item_coverage=0.5)
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "longest_match", "clean_text", "kept"
    ) == [
        (1, 3, "We asked: […] course, matters to us.", True),
        (2, 3, "[…]?", False),
        (3, 0, "The capital", True),
    ]
    with pytest.raises(InvalidSettingError):
        ContaminationThresholds(match_words=0)


def test_empty_tables(spark):
    assert (
        decontaminate(
            make_docs_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert collect_sorted_tuples(
        decontaminate(make_docs_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])),
        "n_words",
        "n_hit",
    ) == [(2, 0)]


def test_job_matches_brute_force(spark, medium_data):
    ngram_index = build_ngram_index(
        [
            (row["item_id"], row["text"])
            for row in read_parquet_rows(medium_data, "benchmark")
        ],
        10,
    )
    expected = [
        (
            row["doc_id"],
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for row in read_parquet_rows(medium_data, "documents")
        for n_words, n_hit, item_ids in [brute_force_overlap(row["text"], ngram_index)]
    ]
    assert [
        row[:6] for row in collect_sorted_tuples(benchmark_overlap(spark, medium_data))
    ] == sorted(expected)
    assert any(row[-1] for row in expected)
