import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    assert_conflicting_columns_preserved,
    fold,
    random_words,
    split_on_whitespace,
    read_parquet_rows,
    with_conflicting_columns,
)
from tsrisk.errors import InvalidSettingError
from tsrisk.llm import passage_tiles
from tsrisk.llm.compact_windows import compact_windows
from tsrisk.llm.queries import repeated_passages
from tsrisk.llm.substring_dedup import PassageSearchConfig, remove_repeated_passages
from tsrisk.llm.words import GOLDEN_RATIO_64, TokenizedTexts, mix64


def sliding_passages(text, length):
    words = tuple(split_on_whitespace(fold(text)))
    return [words[i : i + length] for i in range(len(words) - length + 1)]


def find_duplicate_words(rows, length, is_duplicate):
    """Map each document ID to the word positions in passages duplicated from an earlier document."""
    seen, positions_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        passages = sliding_passages(text, length)
        duplicates = {
            passage for passage in set(passages) if is_duplicate(passage, seen)
        }
        positions_by_doc[doc_id] = {
            i + n
            for i, passage in enumerate(passages)
            if passage in duplicates
            for n in range(length)
        }
        seen.update(passages)
    return positions_by_doc


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_each_passage_belongs_to_one_window_rooted_at_its_minimum(sequences, width):
    values = np.array(
        [value for sequence in sequences for value in sequence], np.uint64
    )
    bounds = np.cumsum([0, *map(len, sequences)])
    windows = compact_windows(values, bounds[:-1], bounds[1:], width)
    starts = [
        i
        for left, right in zip(bounds, bounds[1:])
        for i in range(left, right - width + 1)
    ]
    actual = sorted(
        (i, values[root]) for root, start, stop in windows for i in range(start, stop)
    )
    assert actual == [(i, values[i : i + width].min()) for i in starts]


def test_removes_all_exact_duplicates_and_only_true_near_duplicates(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(2)
    config = PassageSearchConfig(passage_words=12, shingle_words=2, percent=65)
    phrases = [" ".join(random_words(seed, rng.randint(1, 9))) for seed in range(9)] + [
        "ha " * 14,
        "ha ho " * 8,
    ]
    rows = list(
        enumerate(
            [
                *(" ".join(rng.choices(phrases, k=5)) for _ in range(45)),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )

    def is_near_duplicate(passage, seen):
        shingles = set(zip(passage, passage[1:]))
        candidates = (set(zip(other, other[1:])) for other in seen)
        return any(
            100 * len(shingles & candidate) >= 65 * len(shingles | candidate)
            for candidate in candidates
        )

    exact_positions, near_positions = (
        find_duplicate_words(rows, 12, predicate)
        for predicate in (lambda passage, seen: passage in seen, is_near_duplicate)
    )
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*rows, *rows[:9], (None, rows[0][1])])
    )
    results = remove_repeated_passages(docs_df, config).collect()
    assert len(results) == len(rows) + 10 and exact_positions != near_positions
    assert_conflicting_columns_preserved(results)
    for row in results:
        removed_positions = {
            i for start, stop in row.repeated_spans for i in range(start, stop)
        }
        assert (
            exact_positions.get(row.doc_id, set())
            <= removed_positions
            <= near_positions.get(row.doc_id, set())
        )
        remaining_words = [
            word
            for i, word in enumerate(split_on_whitespace(row.text))
            if i not in removed_positions
        ]
        assert [
            word for word in split_on_whitespace(row.clean_text) if word != "[…]"
        ] == remaining_words
        assert row.n_repeated == len(removed_positions) and (
            removed_positions or row.clean_text == row.text
        )
        assert row.is_source == any(row.doc_id in other.source_ids for other in results)


def test_detects_near_duplicates_with_one_changed_word(spark):
    rows = []
    for doc_id in range(60):
        passage = random_words(doc_id, 70)
        edited = [*passage[:35], "changed", *passage[36:]]
        rows += [
            (doc_id, " ".join(passage)),
            (100 + doc_id, " ".join(random_words(("a", doc_id), 20) + edited)),
        ]
    duplicates = (
        remove_repeated_passages(make_docs_df(spark, rows))
        .where("n_repeated > 0")
        .collect()
    )
    assert all(row.source_ids == [row.doc_id - 100] for row in duplicates)
    assert len(duplicates) >= 57


def brute_force_near_duplicates(rows, config):
    """Return near-duplicate (doc_id, word position) pairs: those with enough MinHash matches, and the full set."""
    seen = []
    minhash_positions = set()
    all_positions = set()
    seeds = np.arange(config.n_hashes, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    for doc_id, text in sorted(rows):
        shingles = TokenizedTexts(pa.array([text])).shingles(config.shingle_words)
        passages = [
            shingles[i : i + config.width]
            for i in range(len(shingles) - config.passage_words + 1)
        ]
        hashed_passages = [
            (set(passage.tolist()), mix64(passage + seeds).min(axis=1))
            for passage in passages
        ]
        for i, (shingle_set, signature) in enumerate(hashed_passages):
            positions = {(doc_id, i + n) for n in range(config.passage_words)}
            for source_set, source_signature in seen:
                if not shingle_set.isdisjoint(source_set) and 100 * len(
                    shingle_set & source_set
                ) >= config.percent * len(shingle_set | source_set):
                    all_positions |= positions
                    if (signature == source_signature).sum() >= config.min_hashes:
                        minhash_positions |= positions
        seen += hashed_passages
    return minhash_positions, all_positions


@pytest.mark.parametrize("tile_stretches", [passage_tiles.TILE_STRETCHES, 2])
def test_finds_near_duplicate_source_despite_earlier_partial_matches(
    spark, monkeypatch, tile_stretches
):
    monkeypatch.setattr(passage_tiles, "TILE_STRETCHES", tile_stretches)
    # Each synthetic group has fragments below the similarity threshold, then the source passage, then its variants.
    texts = []
    for seed in range(20):
        passage = random_words(seed, 60)
        texts += [
            random_words((seed, i), 20)
            + passage[i : i + 30]
            + random_words((seed, i, "end"), 20)
            for i in (0, 15, 30)
        ]
        texts += [
            passage,
            [*passage[:30], "changed", *passage[31:]],
            [*passage[:22], "added", *passage[22:]],
        ]
        texts += [random_words((seed, "before"), 9) + passage[:38] + passage[39:]]
    rows = list(enumerate(map(" ".join, texts)))
    minhash_positions, all_positions = brute_force_near_duplicates(
        rows, PassageSearchConfig()
    )
    results = remove_repeated_passages(make_docs_df(spark, rows)).collect()
    removed_positions = {
        (row.doc_id, i)
        for row in results
        for start, stop in row.repeated_spans
        for i in range(start, stop)
    }
    assert len(removed_positions) >= 0.95 * len(all_positions)
    assert minhash_positions <= removed_positions <= all_positions
    assert all(
        row.doc_id // 7 * 7 + 3 <= source_id < row.doc_id
        for row in results
        for source_id in row.source_ids
    )


def test_handles_empty_table_and_rejects_invalid_config(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []
    with pytest.raises(InvalidSettingError):
        PassageSearchConfig(min_hashes=5)


def test_job_removes_all_exact_duplicates_and_preserves_unique_documents(
    spark, medium_data
):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(medium_data, "documents")
    ]
    exact_positions, short_match_positions = (
        find_duplicate_words(rows, length, lambda passage, seen: passage in seen)
        for length in (50, 15)
    )
    for row in repeated_passages(spark, medium_data).collect():
        removed_positions = {
            i
            for span in row.spans.split(",")
            if span
            for i in range(*map(int, span.split(":")))
        }
        assert exact_positions[row.doc_id] <= removed_positions
        assert short_match_positions[row.doc_id] or not removed_positions
