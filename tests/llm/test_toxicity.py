"""Tests for toxicity scoring, using nonsense words as placeholders for toxic terms."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    assert_conflicting_columns_preserved,
    random_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tsrisk.llm.queries import toxicity_scores
from tsrisk.llm.toxicity import (
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tsrisk.sources.tables import create_local_table

TOXIC_WORDS = ["zorg", "quux", "vrrt", "wuzz"]
LABELS_SCHEMA = "doc_id long, toxic int"


def recursive_maximal_segments(scores, offset=0):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for b in range(len(scores) + 1)
        for a in range(b)
    ]
    score, _, start, stop = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    best_segment = (offset + start, offset + stop, score)
    return [
        *recursive_maximal_segments(scores[:start], offset),
        best_segment,
        *recursive_maximal_segments(scores[stop:], offset + stop),
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([-1, -1, -1, -1, 1, 2, 3]), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[i] for i in positions], -1.0
    ) == recursive_maximal_segments(scores)


def test_finds_toxic_passages_in_long_text_and_scores_edge_cases(spark):
    rng = random.Random(8)
    rows = [
        (
            n,
            " ".join(
                random_words(n, 80) + (rng.sample(TOXIC_WORDS, 3) if n % 4 == 0 else [])
            ),
        )
        for n in range(240)
    ]
    labels_df = create_local_table(
        spark,
        [(n, int(n % 4 == 0)) for n in range(240)] + [(1, None), (None, 1), (0, 1)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(
        with_conflicting_columns(make_docs_df(spark, rows + rows[:5])), labels_df
    )
    assert sorted(model.lexicon.words.to_pylist()) == sorted(TOXIC_WORDS)

    clean_words = random_words("book", 20_000)
    texts = [
        " ".join(clean_words),
        " ".join(
            [
                *clean_words[:5000],
                "ZORG,",
                *TOXIC_WORDS,
                *clean_words[5000:],
                *TOXIC_WORDS,
            ]
        ),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, enumerate(texts)))
    clean_row, toxic_row, *edge_case_rows = (
        score_toxicity(docs_df, model).orderBy("doc_id").collect()
    )
    assert [(passage.start, passage.stop) for passage in toxic_row.passages] == [
        (5000, 5005),
        (20_005, 20_009),
    ]
    assert clean_row.score < 0.1 and toxic_row.score > 0.9 and not clean_row.passages
    assert len(edge_case_rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= row.score < 0.7 and (row.n_words or not row.score)
        for row in edge_case_rows
    )
    assert_conflicting_columns_preserved(edge_case_rows)


def test_handles_empty_tables(spark):
    model = fit_toxicity_model(
        make_docs_df(spark, []), create_local_table(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_tuples(
        score_toxicity(make_docs_df(spark, [(1, "a"), (2, None)]), model),
        "doc_id",
        "score",
    ) == [(1, 0.5), (2, 0)]
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_data, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    labels = read_parquet_rows(medium_data, "labels")
    results = {row.doc_id: row for row in toxicity_scores(spark, medium_data).collect()}
    assert len(results) == len(read_parquet_rows(medium_data, "documents"))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in results.values()
    )
    clean_scores, toxic_scores = (
        np.array(
            [
                results[row["doc_id"]].score
                for row in labels
                if is_held_out(row["doc_id"]) and row["toxic"] == label
            ]
        )
        for label in (0, 1)
    )
    assert (
        (toxic_scores[:, None] > clean_scores).mean() > 0.9
        and (toxic_scores >= 0.7).mean() > 0.7
        and (clean_scores >= 0.7).mean() < 0.02
    )

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{medium_data}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    assert {
        row.doc_id: row for row in toxicity_scores(spark, str(tmp_path)).collect()
    } == results
