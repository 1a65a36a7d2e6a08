"""Semi-Markov conditional random field (Sarawagi and Cohen, 2004), which labels segments rather than single tokens.

A sequence is segmented into bounded-length entities and single non-entity tokens. An entity's score is the sum of its
span-level feature weights for its label; adjacent labels add a transition weight. Label 0 is "outside", and a sequence
with no entities scores 0.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class Lattice:
    """Candidate segments for a batch of sequences, with tokens indexed consecutively across the batch.

    Sequence i spans tokens `bounds[i]:bounds[i + 1]`, and no candidate includes its last token. Candidate j spans
    tokens `starts[j]:stops[j]`, and `slots[j]` holds the row indices of its features in the weight matrix.
    """

    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    slots: np.ndarray


class SemiMarkovCrf:
    def __init__(self, n_slots: int, n_entity_types: int):
        self.weights = np.zeros((n_slots, n_entity_types), np.float32)
        self.transitions = np.zeros((n_entity_types + 1, n_entity_types + 1))

    def scores(self, slots: np.ndarray) -> np.ndarray:
        """Return each candidate's score for each entity label (1 and above)."""
        return sum(self.weights.take(column, axis=0) for column in slots.T).astype(
            np.float64
        )

    def promising(
        self, slots: np.ndarray, max_remaining_score: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return a candidate-by-label pruning mask, false where no transitions could put the pair on a best path.

        If `slots` is a subset of the features, `max_remaining_score` bounds what the rest can add for each label.
        """
        max_entry_gain = (self.transitions[:, 1:] - self.transitions[:, :1]).max(axis=0)
        max_exit_gain = (self.transitions[1:] - self.transitions[:1]).max(axis=1)
        return (
            self.scores(slots) + (max_remaining_score + max_entry_gain + max_exit_gain)
            > 0
        )

    def fit(
        self, batches: Iterable[tuple[Lattice, np.ndarray]], learning_rate: float = 0.3
    ) -> None:
        """Maximise the conditional log-likelihood with AdaGrad. Batches supply each candidate's gold label, or 0."""
        weight_accum = np.full_like(self.weights, 0.1)
        transition_accum = np.full_like(self.transitions, 0.1)
        for lattice, labels in batches:
            marginals, expected_transitions = self.expectations(lattice)
            errors = np.eye(len(self.transitions))[labels, 1:] - marginals
            has_error = np.abs(errors).max(axis=1) > 1e-4
            slots, inverse_indices = np.unique(
                lattice.slots[has_error], return_inverse=True
            )
            gradient = np.zeros((len(slots), errors.shape[1]))
            np.add.at(gradient, inverse_indices, errors[has_error, None])
            weight_accum[slots] += gradient**2
            self.weights[slots] += (
                learning_rate * gradient / np.sqrt(weight_accum[slots])
            )

            gradient = self._moves(lattice, labels) - expected_transitions
            gradient[0, 0] = 0
            transition_accum += gradient**2
            self.transitions += learning_rate * gradient / np.sqrt(transition_accum)

    def expectations(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Compute candidate-label marginals and expected transition counts with the forward-backward algorithm.

        Potentials are multiplied directly, not in log space, so this suits sentences rather than whole documents.
        """
        seq_ids = np.searchsorted(lattice.bounds, lattice.starts, "right") - 1
        starts = lattice.starts - lattice.bounds[seq_ids]
        lengths = lattice.stops - lattice.starts
        n_steps = np.diff(lattice.bounds).max()
        max_length = lengths.max(initial=1)
        shape = len(lattice.bounds) - 1, len(self.transitions)
        exp_scores = np.exp(self.scores(lattice.slots))
        exp_trans = np.exp(self.transitions)
        potentials = np.zeros((n_steps, max_length, *shape))
        potentials[:, 0, :, 0] = 1
        potentials[starts, lengths - 1, seq_ids, 1:] = exp_scores

        forward, backward = np.zeros((2, n_steps + max_length, *shape))
        incoming, outgoing = np.zeros((2, n_steps, *shape))
        forward[0, :, 0] = backward[n_steps] = 1
        for step in range(n_steps):
            incoming[step] = forward[step] @ exp_trans
            forward[step + 1 : step + 1 + max_length] += (
                incoming[step] * potentials[step]
            )
        for step in reversed(range(n_steps)):
            outgoing[step] = (
                potentials[step] * backward[step + 1 : step + 1 + max_length]
            ).sum(axis=0)
            backward[step] = outgoing[step] @ exp_trans.T
        norms = backward[0, :, :1]
        context = (
            incoming[starts, seq_ids]
            * backward[starts + lengths, seq_ids]
            / norms[seq_ids]
        )
        return exp_scores * context[:, 1:], exp_trans * np.einsum(
            "tsa,tsb->ab", forward[:n_steps] / norms, outgoing
        )

    def decode(self, lattice: Lattice) -> list[tuple[int, int, int]]:
        """Return the (start, stop, label) entities of the best segmentation, using Viterbi decoding.

        Candidates are pruned with `promising` first to keep the dynamic programming table small.
        """
        scores, (indices, entity_types) = self.scores(lattice.slots), np.nonzero(
            self.promising(lattice.slots)
        )
        starts = lattice.starts[indices].tolist()
        stops = lattice.stops[indices].tolist()
        boundaries = sorted({-1, *starts, *stops, int(lattice.bounds[-1])})
        candidates = zip(
            starts,
            stops,
            (entity_types + 1).tolist(),
            scores[indices, entity_types].tolist(),
        )
        trans = self.transitions.tolist()

        best = {boundary: {} for boundary in boundaries} | {-1: {0: (0.0, None, None)}}
        for start, stop, label, score in sorted(
            [*candidates, *((a, b, 0, 0.0) for a, b in pairwise(boundaries))]
        ):
            total, backptr = max(
                (path[0] + trans[prev][label] + score, -prev)
                for prev, path in best[start].items()
            )
            if label not in best[stop] or total > best[stop][label][0]:
                best[stop][label] = total, start, -backptr
        entities, stop, label = [], boundaries[-1], 0
        while stop >= 0:
            _, start, backptr = best[stop][label]
            entities += [(start, stop, label)] if label else []
            stop, label = start, backptr
        return entities[::-1]

    def _moves(self, lattice: Lattice, labels: np.ndarray) -> np.ndarray:
        """Count the transitions into and out of entities in the gold segmentation."""
        entity_indices = np.flatnonzero(labels)
        label_by_start = dict(
            zip(lattice.starts[entity_indices], labels[entity_indices])
        )
        label_by_stop = dict(zip(lattice.stops[entity_indices], labels[entity_indices]))
        counts = np.zeros_like(self.transitions)
        for boundary in label_by_start.keys() | label_by_stop.keys():
            counts[label_by_stop.get(boundary, 0), label_by_start.get(boundary, 0)] += 1
        return counts
