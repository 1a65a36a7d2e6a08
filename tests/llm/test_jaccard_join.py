import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted_tuples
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
from tsrisk.llm import jaccard_join
from tsrisk.llm.components import connected_components
from tsrisk.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tsrisk.llm.prefix_tree import build_tree, find_similar_sets
from tsrisk.llm.queries import near_duplicate_classes
from tsrisk.operators.skew import BLOCK_ROWS_SETTING
from tsrisk.sources.tables import create_local_table
from tsrisk.storage import scratch_tables


def find_component_roots(adjacency):
    roots = {}
    for node in sorted(adjacency):
        stack = [node]
        while stack:
            if (current := stack.pop()) not in roots:
                roots[current] = node
                stack += adjacency[current]
    return roots


def brute_force_clusters(rows, width, threshold_pct):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in rows:
        words = tuple(split_on_whitespace(fold(text)))
        shingle_sets[doc_id] = {
            words[i : i + width]
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    adjacency = {
        doc_id: [
            other_id
            for other_id, overlap in Counter(
                other_id for shingle in shingles for other_id in inverted_index[shingle]
            ).items()
            if other_id != doc_id
            and 100 * overlap
            >= threshold_pct * (len(shingles) + len(shingle_sets[other_id]) - overlap)
        ]
        for doc_id, shingles in shingle_sets.items()
    }
    roots = find_component_roots(adjacency)
    return sorted(
        (doc_id, len(shingles), roots[doc_id], len(adjacency[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    )


def make_near_duplicate_corpus():
    """Build a corpus of edit chains, near and exact duplicates, templates, a shared header and tiny vocabularies."""
    rng, texts = random.Random(4), []
    for chain in range(4):
        words = random_words(chain, 25 + 20 * chain)
        for step in range(25):
            pos = rng.randrange(len(words))
            words = (
                words[:pos]
                + random_words((chain, step), rng.randint(0, 2))
                + words[pos + rng.randint(0, 1) :]
            )
            texts.append(words)
    base_words = random_words("family", 70)
    texts += [
        [*base_words[:pos], rng.choice("xyz"), *base_words[pos + 1 :]]
        for pos in rng.choices(range(70), k=90)
    ]
    texts += [
        [*random_words(size, size), f"page{i}"] for size in (4, 9, 40) for i in range(8)
    ]
    texts += [random_words("copy", 30)] * 40 + [
        random_words("header", 30) + random_words(i, i) for i in range(30)
    ]
    texts += [rng.choices("aAb", k=rng.randint(1, 12)) for _ in range(60)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def generate_edited_copies(seed, words, n_copies, edit_counts):
    rng = random.Random(seed)
    for _ in range(n_copies):
        edit_positions = rng.sample(range(len(words)), rng.choice(edit_counts))
        yield " ".join(
            rng.choice("xyz") if pos in edit_positions else word
            for pos, word in enumerate(words)
        )


SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
    min_size=1,
    max_size=12,
)


@settings(deadline=None, database=None, max_examples=200)
@given(SETS_STRATEGY, SETS_STRATEGY, st.integers(1, 100))
def test_prefix_tree_search_matches_pairwise_comparison(
    indexed_sets, probe_sets, threshold_pct
):
    def to_arrays(sets):
        return [np.array(sorted(tokens)) for tokens, _ in sets], np.array(
            [len(tokens) + n_unshared for tokens, n_unshared in sets]
        )

    matches = find_similar_sets(
        build_tree(*to_arrays(indexed_sets)), *to_arrays(probe_sets), threshold_pct
    )
    assert sorted(
        (set_idx, probe_idx)
        for set_idx, probe_indices in matches
        for probe_idx in probe_indices
    ) == [
        (set_idx, probe_idx)
        for set_idx, (left, left_unshared) in enumerate(indexed_sets)
        for probe_idx, (right, right_unshared) in enumerate(probe_sets)
        if 100 * len(left & right)
        >= threshold_pct * (len(left | right) + left_unshared + right_unshared)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "tile_sets"), [(3, 90, 1024), (5, 80, 1024), (3, 75, 6)]
)
def test_clusters_match_brute_force(spark, configure, width, percent, tile_sets):
    if tile_sets < 10:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        configure(BLOCK_ROWS_SETTING, 20)
    rows = make_near_duplicate_corpus()
    docs = with_conflicting_columns(
        make_docs_df(
            spark, [*rows, *rows[:30], (None, rows[0][1]), (rows[1][0], "short")]
        )
    )
    expected = brute_force_clusters(rows, width, percent)
    assert (
        collect_sorted_tuples(
            cluster_by_jaccard(docs, SimilarityConfig(width, percent), tile_sets)
        )
        == expected
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_adjacent_cliques_with_outliers_match_brute_force(spark, count_links):
    words = random_words("first", 80)
    texts = [
        *generate_edited_copies(1, words, 150, [0, 1, 1, 2, 3, 5]),
        *generate_edited_copies(
            2, words[:73] + random_words("second", 7), 100, [0, 1, 1, 2, 4]
        ),
        *generate_edited_copies(3, random_words("third", 80), 60, [1, 3]),
    ]
    rows = list(enumerate(texts))
    clusters_df = cluster_by_jaccard(
        make_docs_df(spark, rows),
        SimilarityConfig(3, 80),
        tile_sets=12,
        count_links=count_links,
    )
    assert collect_sorted_tuples(clusters_df) == [
        row if count_links else row[:3] for row in brute_force_clusters(rows, 3, 80)
    ]


@pytest.mark.parametrize(("edits", "count_links"), [(2, True), (4, False)])
def test_dense_cluster_skips_tile_join(spark, monkeypatch, edits, count_links):
    def fail_if_called(tile, percent):
        raise AssertionError(f"{len(tile)} sets were compared")

    monkeypatch.setattr(jaccard_join, "_join_tile", fail_if_called)
    words = random_words("close", 200)
    rows = list(
        enumerate([" ".join(words), *generate_edited_copies(0, words, 399, [edits])])
    )
    clusters_df = cluster_by_jaccard(
        make_docs_df(spark, rows), tile_sets=50, count_links=count_links
    )
    assert set(collect_sorted_tuples(clusters_df.drop("doc_id", "n_shingles"))) == {
        (0, 399) if count_links else (0,)
    }


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark):
    words = random_words(0, 15)
    ten_shingles, eight_shingles, eleven_shingles = (
        " ".join(words[:n_words]) for n_words in (14, 12, 15)
    )
    rows = [
        (5, ten_shingles),
        (3, eight_shingles),
        (9, eleven_shingles),
        (7, "alone"),
        (7, "alone"),
        (None, eleven_shingles),
        (1, None),
        (2, ""),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(make_docs_df(spark, rows))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated_rows) == {
        1: 1,
        2: 1,
        3: 1,
        7: 1,
        None: 1,
    }
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_connected_components_on_long_chains_and_star_graph(spark):
    nodes = random.Random(0).sample(range(1000), 300)
    edges = [
        *zip(nodes[:120], nodes[1:120]),
        *((nodes[120], leaf) for leaf in nodes[120:]),
        *zip(range(2000, 2040), range(2001, 2041)),
    ]
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    with scratch_tables(spark) as scratch:
        actual = collect_sorted_tuples(
            connected_components(
                create_local_table(spark, edges, "node long, other long"), scratch
            ),
            "node",
            "root",
        )
    assert actual == sorted(
        (node, root)
        for node, root in find_component_roots(adjacency).items()
        if node != root
    )


def test_job_matches_brute_force(spark, medium_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(medium_data, "documents")
    ]
    assert collect_sorted_tuples(
        near_duplicate_classes(spark, medium_data)
    ) == brute_force_clusters(rows, 3, 90)
