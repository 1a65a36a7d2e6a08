"""Jaccard similarity join of two bounded set collections: one is indexed in a trie, and the other probes it in bulk.

A set is an ascending array of non-negative integers. Its `size` may also count elements that were omitted from the
array because they occur in no other set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from tsrisk.llm.words import counts_to_offsets


@dataclass
class TrieNode:
    """Sets with a common prefix. `edge` extends the parent's prefix; a leaf holds the single set at index `member`."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    member: int
    children: list = field(default_factory=list)


def build_tree(sets: Sequence[np.ndarray], sizes: np.ndarray) -> TrieNode:
    """Build a path-compressed trie. Once sorted, each node's sets are contiguous and split where they first differ."""
    order = np.array(
        sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    )
    lengths = np.array([len(sets[i]) for i in order])
    prefix_lengths = np.array(
        [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(order)], np.int64
    )
    roots = []
    stack = [(roots, 0, len(sets), 0)]
    while stack:
        siblings, start, stop, parent_depth = stack.pop()
        depth = prefix_lengths[start : stop - 1].min(initial=lengths[start])
        edge = sets[order[start]][parent_depth:depth]
        node = TrieNode(
            edge,
            lengths[start:stop].max() - depth,
            sizes[order[start:stop]].min(),
            order[start],
        )
        siblings.append(node)
        if stop - start > 1:
            split_points = (
                start + 1 + np.flatnonzero(prefix_lengths[start : stop - 1] == depth)
            )
            stack += [
                (node.children, lo, hi, depth)
                for lo, hi in pairwise([start, *split_points, stop])
            ]
    return roots[0]


def find_similar_sets(
    tree: TrieNode, probes: Sequence[np.ndarray], sizes: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (set index, probe indices) for each indexed set that is at least `percent` similar to one or more probes.

    The overlap with a common prefix is computed once for the whole subtree. A probe is pruned from a subtree when its
    similarity upper bound is below the threshold. The bound assumes that the rest of the probe or of the longest path,
    whichever is shorter, matches in full. At a leaf no elements remain, so the bound is exact.
    """
    index = _ProbeIndex(probes)
    stack = [(tree, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while stack:
        node, probe_ids, overlap = stack.pop()
        overlap = overlap + index.overlaps(node.edge)[probe_ids]
        max_remaining = node.longest_rest
        if max_remaining and len(node.edge):
            max_remaining = np.minimum(
                max_remaining, index.members_after(node.edge[-1], probe_ids)
            )
        can_match = (100 + percent) * (overlap + max_remaining) >= percent * (
            node.smallest_size + sizes[probe_ids]
        )
        if can_match.any():
            probe_ids, overlap = probe_ids[can_match], overlap[can_match]
            stack += [(child, probe_ids, overlap) for child in node.children]
            if not node.children:
                yield node.member, probe_ids


class _ProbeIndex:
    """Inverted index from each element to a bitmap of the probes that contain it."""

    def __init__(self, probes: Sequence[np.ndarray]):
        self.bounds = counts_to_offsets([len(probe) for probe in probes])
        probe_ids = np.repeat(np.arange(len(probes)), np.diff(self.bounds))
        self.numbers, rows = np.unique(np.concatenate(probes), return_inverse=True)
        self.holders = np.zeros((len(self.numbers), (len(probes) + 7) // 8), np.uint8)
        np.add.at(
            self.holders.ravel(),
            rows * self.holders.shape[1] + probe_ids // 8,
            np.uint8(128 >> probe_ids % 8),
        )
        self.sorted_keys = probe_ids * len(self.numbers) + rows

    def overlaps(self, elements: np.ndarray) -> np.ndarray:
        rows = np.minimum(
            np.searchsorted(self.numbers, elements), len(self.numbers) - 1
        )
        return np.unpackbits(
            self.holders[rows[self.numbers[rows] == elements]], axis=1
        ).sum(axis=0, dtype=np.int32)

    def members_after(self, element: int, probe_ids: np.ndarray) -> np.ndarray:
        row = np.searchsorted(self.numbers, element, "right")
        return self.bounds[probe_ids + 1] - np.searchsorted(
            self.sorted_keys, probe_ids * len(self.numbers) + row
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return np.append(left[:length] != right[:length], True).argmax()
