"""Tiled similarity join of passages that share a signature, compared at every offset.

A stretch holds the shingles of a document's consecutive passages with the same signature. It is either a query
(`seeks` is true) or a candidate source. Each query stretch is compared with each distinct candidate stretch of the
same signature in exactly one tile.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsrisk.llm.tasks import list_column
from tsrisk.llm.words import counts_to_offsets, concat_ranges

TILE_STRETCHES = 4096
_PASSAGE_BATCH_SIZE = 512


def find_similar_passages(stretches: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the ranges [`first`, `stop`) of query passages similar to a candidate from an earlier `source_id`.

    `stretches` has the columns `doc_id`, `text_hash`, `signature`, `seeks`, `first` and `shingles`, plus the
    per-signature counts `n_seeking` and `n_offered`, which only determine how many tiles a signature is split into.
    """
    n_query_buckets, n_candidate_buckets = (
        F.ceil(F.col(name) / TILE_STRETCHES) for name in ("n_seeking", "n_offered")
    )
    is_query = F.col("seeks")
    row_hash = F.xxhash64("doc_id", "text_hash", "first")
    bucket = F.pmod(
        row_hash, F.when(is_query, n_query_buckets).otherwise(n_candidate_buckets)
    )
    other_buckets = F.sequence(
        F.lit(0), F.when(is_query, n_candidate_buckets).otherwise(n_query_buckets) - 1
    )
    tiles = (
        stretches.withColumn("other", F.explode(other_buckets))
        .withColumn(
            "tile",
            F.when(is_query, F.array(bucket, "other")).otherwise(
                F.array("other", bucket)
            ),
        )
        .repartition("signature", "tile")
        .groupBy("signature", "tile")
        .agg(
            F.collect_list(
                F.struct("doc_id", "text_hash", "seeks", "first", "shingles")
            ).alias("members")
        )
    )

    def compare_batch(members: pa.Array) -> pa.Array:
        return _compare_tiles(members, width, percent)

    result_schema = "array<struct<doc_id: long, text_hash: long, source_id: long, first: int, stop: int>>"
    matches = F.arrow_udf(compare_batch, result_schema).asNondeterministic()("members")
    return tiles.select(matches.alias("found")).select(F.inline("found"))


def _compare_tiles(tiles: pa.Array, width: int, percent: int) -> pa.Array:
    stretches = tiles.flatten()
    doc_ids, text_hashes, is_query, doc_offsets = (
        stretches.field(name).to_numpy(zero_copy_only=False)
        for name in ("doc_id", "text_hash", "seeks", "first")
    )
    shingles = stretches.field("shingles").flatten().to_numpy()
    lengths = stretches.field("shingles").value_lengths().to_numpy()
    offsets = counts_to_offsets(lengths)
    matches = [np.empty((3, 0), np.int64)]
    for lo, hi in pairwise(counts_to_offsets(tiles.value_lengths().to_numpy())):
        tile = _Tile(shingles[offsets[lo] : offsets[hi]], lengths[lo:hi], width)
        starts, source_ids = tile.earliest_sources(
            doc_ids[lo:hi], is_query[lo:hi], percent
        )
        if len(starts):
            members = lo + tile.owners[starts]
            matches.append(
                np.array(
                    [
                        members,
                        source_ids,
                        doc_offsets[members] + offsets[lo] + starts - offsets[members],
                    ]
                )
            )
    members, source_ids, starts = np.hstack(matches)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (
        (np.diff(members) != 0) | (np.diff(source_ids) != 0) | (np.diff(starts) != 1)
    )
    members = members[is_run_start]
    starts = starts.astype(np.int32)
    runs = {
        "doc_id": doc_ids[members],
        "text_hash": text_hashes[members],
        "source_id": source_ids[is_run_start],
    }
    runs |= {
        "first": starts[is_run_start],
        "stop": starts[np.roll(is_run_start, -1)] + 1,
    }
    return list_column(
        runs,
        np.searchsorted(members, counts_to_offsets(tiles.value_lengths().to_numpy())),
    )


class _Tile:
    """The concatenated stretches of one tile. A passage is identified by the index of its first shingle."""

    def __init__(self, shingles: np.ndarray, lengths: np.ndarray, width: int):
        self.shingles, self.width = shingles, width
        self.owners = np.repeat(np.arange(len(lengths)), lengths)
        self.starts = np.flatnonzero(
            self.owners[: len(shingles) - width + 1] == self.owners[width - 1 :]
        )
        order = np.argsort(shingles, kind="stable")
        is_duplicate = shingles[order[1:]] == shingles[order[:-1]]
        self.numbers = np.empty_like(order)
        self.numbers[order] = counts_to_offsets(~is_duplicate)
        # Count only the first occurrence of each shingle value within a passage.
        self._counts_from = np.maximum(np.arange(len(shingles)) - width + 1, 0)
        np.maximum.at(
            self._counts_from, order[1:][is_duplicate], order[:-1][is_duplicate] + 1
        )
        self.sizes = self._sums(np.ones_like(order))

    def earliest_sources(
        self, doc_ids: np.ndarray, is_query: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query passages that match a candidate with a smaller doc ID, and the smallest such ID for each."""
        doc_ids = doc_ids[self.owners]
        is_query = is_query[self.owners]
        no_match = np.iinfo(np.int64).max
        queries = self.starts[is_query[self.starts]]
        candidates = self.starts[~is_query[self.starts]]
        min_candidate_ids = np.full(len(doc_ids), no_match)
        np.minimum.at(min_candidate_ids, self.numbers[~is_query], doc_ids[~is_query])
        seen_before = is_query & (min_candidate_ids[self.numbers] < doc_ids)
        queries = self._with_enough(seen_before, queries, candidates, percent)
        if not len(queries):
            return queries, queries
        is_shared = (
            np.bincount(self.numbers[seen_before], minlength=len(doc_ids))[self.numbers]
            > 0
        )
        candidates = self._with_enough(is_shared, candidates, queries, percent)

        # Passages with the same size and shared shingles have the same similarities, so compare only one per group.
        group_keys = self._sums(self.shingles * is_shared) + self.sizes
        candidates = candidates[np.argsort(doc_ids[candidates], kind="stable")]
        candidates = candidates[
            np.sort(np.unique(group_keys[candidates], return_index=True)[1])
        ]
        latest_first = queries[np.argsort(doc_ids[queries])[::-1]]
        query_keys, indices = np.unique(group_keys[latest_first], return_index=True)
        latest = latest_first[indices]
        pending = np.argsort(indices)
        source_ids = np.full(len(indices), no_match)
        for offset in range(0, len(candidates), _PASSAGE_BATCH_SIZE):
            batch = candidates[offset : offset + _PASSAGE_BATCH_SIZE]
            pending = pending[doc_ids[latest[pending]] > doc_ids[batch[0]]]
            if not len(pending):
                break
            matches = self._first_similar(latest[pending], batch, is_shared, percent)
            source_ids[pending[matches >= 0]] = doc_ids[matches[matches >= 0]]
            pending = pending[matches < 0]
        source_ids = source_ids[np.searchsorted(query_keys, group_keys[queries])]
        return (
            queries[source_ids < doc_ids[queries]],
            source_ids[source_ids < doc_ids[queries]],
        )

    def _sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of the distinct shingles in each passage."""
        deltas = np.zeros(len(weights), np.int64)
        deltas[1:] -= weights[:-1]
        np.add.at(deltas, self._counts_from, weights.astype(np.int64))
        return deltas.cumsum()

    def _with_enough(
        self,
        mask: np.ndarray,
        starts: np.ndarray,
        other_starts: np.ndarray,
        percent: int,
    ) -> np.ndarray:
        """Keep the passages that could match one in `other_starts`, given that only shingles in `mask` can overlap."""
        min_size_sums = self.sizes[starts] + self.sizes[other_starts].min(
            initial=self.width
        )
        return starts[
            (100 + percent) * self._sums(mask)[starts] >= percent * min_size_sums
        ]

    def _first_similar(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        is_shared: np.ndarray,
        percent: int,
    ) -> np.ndarray:
        """Return the first similar candidate for each query, or -1. Overlaps are counted by matrix multiplication."""
        positions = candidates[:, None] + np.arange(self.width)
        vocabulary = np.unique(self.numbers[positions[is_shared[positions]]])
        columns = np.zeros(len(self.numbers), np.int64)
        columns[vocabulary] = 1 + np.arange(len(vocabulary))

        def encode_multi_hot(starts: np.ndarray) -> np.ndarray:
            rows = np.zeros((len(starts), 1 + len(vocabulary)), np.float32)
            np.put_along_axis(
                rows,
                columns[self.numbers[starts[:, None] + np.arange(self.width)]],
                1,
                axis=1,
            )
            return rows[:, 1:]

        candidate_matrix = encode_multi_hot(candidates).T
        matches = np.full(len(queries), -1)
        for offset in range(0, len(queries), _PASSAGE_BATCH_SIZE):
            batch = queries[offset : offset + _PASSAGE_BATCH_SIZE]
            rows, sizes = encode_multi_hot(batch), self.sizes[batch]
            viable = np.flatnonzero(
                (100 + percent) * rows.sum(axis=1)
                >= percent * (sizes + self.sizes[candidates].min())
            )
            is_similar = (100 + percent) * (
                rows[viable] @ candidate_matrix
            ) >= percent * (sizes[viable, None] + self.sizes[candidates])
            matches[offset + viable] = np.where(
                is_similar.any(axis=1), candidates[is_similar.argmax(axis=1)], -1
            )
        return matches
