"""The steps of gradient-boosted regression trees, as they run inside a task.

Splits are chosen from histograms of the residuals. Residuals are kept as whole numbers of a tiny unit, so their sums
are exact, and histograms that are added up from blocks of rows give the very same trees as one over all the rows.

Trees are complete and stored level by level: node `i` has the children `2i + 1` and `2i + 2`, and a row goes right
if its feature is greater than the node's value. A node that doesn't split has the value infinity.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

TREE_ARRAYS = ("split_features", "split_values", "leaf_values")

_PREDICTION_BATCH_ROWS = 10_000
# Up to this many rows are looked up in all trees at once; more are compared column by column, tree after tree.
_LOOKUP_ROWS = 2048
# A sum of residuals stays this many bits long, which leaves a margin below the 53 that a double holds exactly.
_SUM_BITS = 50
# Beside such a sum, its sign and a margin, a 64-bit integer has room for a count of this many bits.
_COUNT_BITS = 11


@dataclass(frozen=True)
class BoostingParams:
    """The settings of a boosted model with squared loss."""

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.8
    seed: int = 42
    bins: int = 32

    def draws(self, tree: int, first: int, count: int) -> np.ndarray:
        """Whether a tree learns from each of `count` rows, from the position `first` in their series on."""
        generator = np.random.Generator(
            np.random.PCG64([self.seed, tree]).advance(first)
        )
        return generator.random(count) < self.subsample


@dataclass(frozen=True)
class Encoding:
    """How one forest sees its rows: each feature as a bin below one of its `edges`, and the target in units."""

    edges: np.ndarray
    lowest: float
    unit: float

    @classmethod
    def of(
        cls, columns: Sequence[tuple[np.ndarray, np.ndarray]], bins: int
    ) -> "Encoding":
        """From each column's ascending distinct values with the number of rows up to each; the target comes last.

        Edges lie between a feature's values if it has few, else at its quantiles. Of many values, it is enough to
        pass the first `bins`, those at the quantiles and the last.
        """
        *features, (targets, (*_, rows)) = columns
        edges = np.full((len(features), bins), np.inf)
        for own, (values, ranks) in zip(edges, features):
            if len(values) <= bins:
                own[: len(values) - 1] = (values[:-1] + values[1:]) / 2
            else:
                own[:-1] = values[
                    np.searchsorted(ranks, np.arange(1, bins) * rows // bins, "right")
                ]
        return cls(
            edges,
            targets[0],
            2.0 ** (math.frexp((targets[-1] - targets[0]) * rows)[1] - _SUM_BITS),
        )

    def encode(self, sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows' bins and targets."""
        bins = np.column_stack(
            [np.searchsorted(own, values) for own, values in zip(self.edges, sample.T)]
        )
        return bins.astype(np.uint16), np.rint(
            (sample[:, -1] - self.lowest) / self.unit
        )

    def forest(
        self, start: float, features: np.ndarray, edges: np.ndarray, leaves: np.ndarray
    ) -> dict:
        """The stored form of a forest, from arrays with one row per tree."""
        arrays = (
            features.astype(np.int8),
            self.edges[features, edges],
            leaves * self.unit,
        )
        return {
            "intercept": self.lowest + start * self.unit,
            **dict(zip(TREE_ARRAYS, map(list, arrays))),
        }


@dataclass(frozen=True)
class Cells:
    """The bins that the features really use. A calendar feature has few, and a short site's work follows their number.

    Rows are counted feature by feature, each from its place in `starts` on. Histograms are then put in the `order` of
    bin and feature, which settles ties between splits; `feature` and `edge` name the cells in that order.
    """

    starts: np.ndarray
    order: np.ndarray
    feature: np.ndarray
    edge: np.ndarray

    @classmethod
    def of(cls, widths: Sequence[int]) -> "Cells":
        starts = np.cumsum([0, *widths], dtype=np.intp)
        edge, feature = np.nonzero(np.arange(max(widths))[:, None] < widths)
        return cls(starts, starts[feature] + edge, feature, edge)

    def add_up(
        self, slots: np.ndarray, weights: np.ndarray, totals: np.ndarray
    ) -> None:
        """Fill in some rows' `totals` up to each bin, by [sum of residuals or count, node, cell]. See `as_weights`."""
        counted = np.zeros(totals.shape[1:], weights.dtype)
        for own in slots:
            np.add.at(counted.ravel(), own, weights)
        # With a node's total taken off each further feature's first bin, one running sum serves all features.
        counted[:, self.starts[1:-1]] -= counted[:, : self.starts[1]].sum(
            axis=1, keepdims=True
        )
        running = counted.cumsum(axis=1).take(self.order, axis=1)
        if np.iscomplexobj(running):
            totals[0], totals[1] = running.real, running.imag
        else:
            np.right_shift(running, _COUNT_BITS, out=totals[0])
            np.bitwise_and(running, (1 << _COUNT_BITS) - 1, out=totals[1])


def as_weights(residuals: np.ndarray, most_rows: int) -> np.ndarray:
    """Numbers by which a row adds to a sum and to a count of up to `most_rows` in one step. Integers are faster."""
    return (
        residuals + 1j
        if most_rows >> _COUNT_BITS
        else (residuals.astype(np.int64) << _COUNT_BITS) + 1
    )


def best_splits(
    totals: np.ndarray, cells: Cells, settings: BoostingParams
) -> tuple[np.ndarray, ...]:
    """For every node, the feature and bin edge that lower the squared error most; its children's leaves and sizes."""
    sums, rows = totals
    every_node = np.arange(len(sums))
    gains = rows * (sums[:, -1:] / np.maximum(rows[:, -1:], 1))
    gains -= sums
    gains *= gains
    balance = rows[:, -1:] - rows
    balance *= rows
    np.putmask(balance, balance == 0, np.inf)
    gains /= balance
    best = gains.argmax(axis=1)
    splits = gains[every_node, best] > 0
    children = np.empty((2, len(sums), 2))
    children[:, :, 0] = totals[:, every_node, np.where(splits, best, -1)]
    children[:, :, 1] = totals[:, :, -1] - children[:, :, 0]
    child_sums, child_rows = children.reshape(2, -1)
    leaves = np.rint(settings.learning_rate * child_sums / np.maximum(child_rows, 1))
    return (
        cells.feature[best],
        np.where(splits, cells.edge[best], settings.bins - 1),
        leaves,
        child_rows,
    )


def fit_forests(samples: Sequence[np.ndarray], settings: BoostingParams) -> list[dict]:
    """One forest for each sample, a matrix whose last column is the target.

    Short samples grow apart from long ones, which need slower weights. No forest depends on the others.
    """
    forests = {}
    for is_long in (False, True):
        if own := {
            no: sample
            for no, sample in enumerate(samples)
            if bool(len(sample) >> _COUNT_BITS) == is_long
        }:
            forests.update(zip(own, _fit_forest_batch(list(own.values()), settings)))
    return [forests[number] for number in range(len(samples))]


def _fit_forest_batch(
    samples: Sequence[np.ndarray], settings: BoostingParams
) -> list[dict]:
    """Grow the forests together, so that every array operation covers many of them.

    Only each node's smaller child is counted, and gets a new place in `totals`. The other is the parent less that one,
    and keeps the parent's place. `number` says which node of the level is at each place.
    """
    sizes = [len(sample) for sample in samples]
    forest = np.repeat(np.arange(len(samples)), sizes)
    position = np.concatenate([np.arange(size) for size in sizes])
    counted = (
        (np.unique(column, return_counts=True) for column in sample.T)
        for sample in samples
    )
    encodings = [
        Encoding.of([(values, rows.cumsum()) for values, rows in own], settings.bins)
        for own in counted
    ]
    bins, targets = map(
        np.concatenate,
        zip(*(own.encode(sample) for own, sample in zip(encodings, samples))),
    )
    starts = np.rint(np.bincount(forest, targets) / sizes)
    residuals = targets - starts[forest]
    cells = Cells.of(bins.max(axis=0).astype(np.intp) + 1)
    slots = np.ascontiguousarray(
        (bins + cells.starts[:-1]).T, np.min_scalar_type(len(cells.order))
    )
    root_slots = slots + forest * len(cells.order)
    # With negated bins beside the plain ones, "greater than" can pick either side of a split.
    signed = np.hstack([bins, -bins.astype(int)]).astype(
        np.min_scalar_type(-settings.bins)
    )
    row_starts = np.arange(0, signed.size, signed.shape[1])
    totals = np.empty((2, len(samples) << settings.depth - 1, len(cells.order)))

    trees = []
    for tree in range(settings.trees):
        drawn = settings.draws(tree, 0, max(sizes)).take(position)
        weights = as_weights(residuals, max(sizes)) * drawn
        place = forest.copy()
        number = np.arange(len(samples))
        splits = []
        cells.add_up(root_slots, weights, totals[:, : len(samples)])
        for levels_left in reversed(range(settings.depth)):
            nodes = len(number)
            feature, edge, leaves, child_rows = best_splits(
                totals[:, :nodes], cells, settings
            )
            splits.append(
                np.array([feature, edge])
                .take(number.argsort(), axis=1)
                .reshape(2, len(samples), -1)
            )
            left = child_rows[::2] <= child_rows[1::2]
            column, limit = feature + left * len(slots), np.where(
                left, -1 - edge, edge
            ).astype(signed.dtype)
            moved = np.flatnonzero(
                signed.take(column.take(place) + row_starts) > limit.take(place)
            )
            parent = place.take(moved)
            place[moved] = parent + nodes
            number = np.concatenate([2 * number + left, 2 * number + ~left])
            if levels_left:
                smaller = totals[:, nodes : 2 * nodes]
                cells.add_up(
                    slots.take(moved, axis=1) + parent * len(cells.order),
                    weights.take(moved),
                    smaller,
                )
                for parents, children in zip(totals[:, :nodes], smaller):
                    parents -= children
        leaves = leaves.take(np.arange(2 * nodes) % nodes * 2 + number % 2)
        residuals -= leaves.take(place)
        trees.append(
            (
                *np.concatenate(splits, axis=2),
                leaves.take(number.argsort()).reshape(len(samples), -1),
            )
        )
    per_forest = (np.stack(arrays, axis=1) for arrays in zip(*trees))
    return [own.forest(*fitted) for own, *fitted in zip(encodings, starts, *per_forest)]


def find_node_indices(columns: np.ndarray, levels: Iterable[Sequence]) -> np.ndarray:
    """Each row's node below these levels of one tree, each of which starts with its nodes' features and values.

    `columns` has a row for each feature. For many rows, comparing whole columns is faster than looking rows up.
    """
    node = np.zeros(columns.shape[1], np.uint8)
    for features, values, *_ in levels:
        right = np.zeros(len(node), bool)
        for number, (feature, value) in enumerate(zip(features, values)):
            right |= (node == number) & (columns[feature] > value)
        node = node.astype(np.min_scalar_type(2 * len(features) - 1), copy=False)
        node += node + right.view(np.uint8)
    return node


def iter_leaf_values_by_tree(
    columns: np.ndarray, *forest: np.ndarray
) -> Iterator[np.ndarray]:
    """For one tree after another, the leaf value of each of many rows. `columns` has a row for each feature."""
    for features, values, leaves in zip(*forest):
        levels = (
            slice((1 << depth) - 1, (2 << depth) - 1)
            for depth in range(len(features).bit_length())
        )
        yield leaves.take(
            find_node_indices(
                columns,
                ((features[own].tolist(), values[own].tolist()) for own in levels),
            )
        )


def iter_leaf_values_by_batch(
    features: np.ndarray,
    split_features: np.ndarray,
    split_values: np.ndarray,
    leaf_values: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """For one stretch of rows after another, each row's leaf value in each tree. Model arrays have a row per tree."""
    trees, inner_nodes = split_features.shape
    tree = np.arange(trees)
    for start in range(0, len(features), _PREDICTION_BATCH_ROWS):
        rows = features[start : start + _PREDICTION_BATCH_ROWS]
        if len(rows) > _LOOKUP_ROWS:
            leaves = iter_leaf_values_by_tree(
                np.ascontiguousarray(rows.T), split_features, split_values, leaf_values
            )
            # In the same layout as below, a row's leaves add up to the very same number.
            yield slice(start, start + len(rows)), np.ascontiguousarray(
                np.array(list(leaves)).T
            )
            continue
        node = np.zeros((len(rows), trees), dtype=np.intp)
        for _ in range(inner_nodes.bit_length()):
            slot = tree * inner_nodes + node
            node = (
                2 * node
                + 1
                + (
                    np.take_along_axis(rows, split_features.take(slot), 1)
                    > split_values.take(slot)
                )
            )
        yield slice(start, start + len(rows)), leaf_values[tree, node - inner_nodes]


def sum_leaf_values(features: np.ndarray, *forest: np.ndarray) -> np.ndarray:
    """For each row, the sum of the leaves that it reaches."""
    sums = np.empty(len(features))
    for rows, leaves in iter_leaf_values_by_batch(features, *forest):
        sums[rows] = leaves.sum(axis=1)
    return sums
