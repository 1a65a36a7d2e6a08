"""Compact windows: represent the min-hashes of all passages in a text with far fewer rows than passages.

The Cartesian tree of a hash sequence has the minimum at its root, with subtrees built from the values to its left and
right. Any passage that lies within a node's subtree and includes the node has that node's value as its min-hash.
For passages of w tokens, only subtrees of at least w tokens are needed: about 2 in every w + 1 nodes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tsrisk.llm.words import counts_to_offsets, concat_ranges

_PASSAGE_BATCH_SIZE = 512


def compact_windows(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return rows of (root, first, stop), where all passages of length `width` starting in `[first, stop)` have the
    minimum `values[root]`. Each passage within a sequence `values[starts[i]:ends[i]]` is covered by exactly one row.

    All trees are built together, level by level. Each subtree is split at all tied minima at once, so repetitive
    text produces neither a deep tree nor one window per repetition.
    """
    windows = [np.empty((0, 3), np.int64)]
    while (is_wide_enough := ends - starts >= width).any():
        starts = starts[is_wide_enough]
        ends = ends[is_wide_enough]
        sizes = ends - starts
        indices = concat_ranges(starts, sizes)
        offsets = counts_to_offsets(sizes)
        subtree_values = values[indices]
        min_indices = np.flatnonzero(
            subtree_values
            == np.repeat(np.minimum.reduceat(subtree_values, offsets[:-1]), sizes)
        )
        roots = indices[min_indices]
        subtree_ids = np.searchsorted(offsets, min_indices, "right") - 1

        run_starts = np.flatnonzero(
            (np.diff(subtree_ids, prepend=-1) != 0)
            | (np.diff(roots, prepend=0) > width)
        )
        run_ends = np.append(run_starts[1:], len(roots)) - 1
        first = np.maximum(
            starts[subtree_ids[run_starts]], roots[run_starts] - width + 1
        )
        stop = np.minimum(roots[run_ends], ends[subtree_ids[run_starts]] - width) + 1
        windows.append(np.column_stack([roots[run_starts], first, stop]))
        starts = np.sort(np.append(starts, roots + 1))
        ends = np.sort(np.append(ends, roots))
    return np.concatenate(windows)


def compare_passages(
    left: np.ndarray,
    right: np.ndarray,
    starts: np.ndarray,
    width: int,
    threshold_pct: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over `starts`: whether the passages are equal, and whether they meet the Jaccard threshold."""

    def count_per_passage(mask: np.ndarray) -> np.ndarray:
        prefix_sums = counts_to_offsets(mask)
        return prefix_sums[starts + width] - prefix_sums[starts]

    is_equal = count_per_passage(left != right) == 0
    # Values absent from `right` count toward the union but not the intersection, which prunes most passages.
    mismatch_indices = np.flatnonzero(left != right)
    values, first_indices = np.unique(left[mismatch_indices], return_index=True)
    is_left_only = np.zeros(len(left), bool)
    is_left_only[mismatch_indices[first_indices]] = ~pc.is_in(
        values, pa.array(right)
    ).to_numpy(zero_copy_only=False)
    is_similar = is_equal.copy()
    candidates = np.flatnonzero(
        ~is_equal
        & (100 * (width - count_per_passage(is_left_only)) >= threshold_pct * width)
    )
    for offset in range(0, len(candidates), _PASSAGE_BATCH_SIZE):
        batch = candidates[offset : offset + _PASSAGE_BATCH_SIZE]
        left_passages, right_passages = (
            sliding_window_view(side, width)[starts[batch]] for side in (left, right)
        )
        union_sizes = _count_distinct(np.hstack([left_passages, right_passages]))
        is_similar[batch] = (
            100
            * (
                _count_distinct(left_passages)
                + _count_distinct(right_passages)
                - union_sizes
            )
            >= threshold_pct * union_sizes
        )
    return is_equal, is_similar


def _count_distinct(rows: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)
