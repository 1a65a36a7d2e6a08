"""Candidate segment generation and span-level feature extraction for the PII model."""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tsrisk.llm.semi_crf import Lattice, SemiMarkovCrf
from tsrisk.llm.words import GOLDEN_RATIO_64, counts_to_offsets, mix64

MAX_ENTITY_TOKENS = 12
SLOT_BITS = 17
# Each feature has one weight for segments with a cue and, in the second half of the table, one for those without.
N_SLOTS = 2 << SLOT_BITS

# Keywords grouped by the role they play in or near PII.
KEYWORDS = {
    "title": "mr mrs ms mx miss dr prof herr frau mme mlle sra",
    "naming": "name",
    "credential": "password passwd pwd passphrase token secret key apikey bearer",
    "dot": "dot",
    "at": "at",
    "street": "street road avenue lane drive boulevard court way",
    "month": "january february march april may june july august september october november december",
    "birth": "born birth birthday dob",
}
# A segment has a cue if it contains a digit or a cue word, or starts within `MAX_CUE_DISTANCE` tokens after a cue word.
CUE_WORDS = [
    word
    for role in ("title", "naming", "credential", "dot")
    for word in KEYWORDS[role].split()
]
MAX_CUE_DISTANCE = 3

_ROLES = {word: role for role, words in KEYWORDS.items() for word in words.split()}
_SPACE, _SIGN, _LETTER_OR_DIGIT = range(3)
_START_BATCH_SIZE = 16_384
_UNCUED_SLOT_OFFSET = 1 << SLOT_BITS
# IDs of the features determined by a segment's start position, and of those that also depend on its length.
_OPENING_FEATURES = 0, 6, 7, 10, 11
_SPAN_FEATURES = 1, 2, 3, 4, 5, 8, 9, 12, 13


class Candidates:
    """A batch of tokenised lines and their candidate PII segments.

    A token is an alphanumeric run or a single other character. Token j is `text[starts[j]:stops[j]]`, where `text` is
    the concatenation of the lines, each terminated by a newline. Line i starts at character `offsets[i]` and token
    `bounds[i]`. No candidate overlaps a (line, start, stop) span in `excluded_spans`.
    """

    def __init__(
        self, lines: Sequence[str], excluded_spans: Sequence[tuple[int, int, int]] = ()
    ):
        self.offsets = counts_to_offsets([len(line) + 1 for line in lines])
        self.starts, self.stops, token_ids, vocab = _tokenise("\n".join([*lines, ""]))
        features = (
            np.array([_extract_token_features(token) for token in vocab], np.int64)
            .reshape(-1, 7)
            .T.take(token_ids, axis=1)
        )
        (
            self._word,
            self._shape,
            self._outline,
            self._digits,
            self._edge,
            self._is_word,
            self._is_cue,
        ) = features

        self.bounds = np.searchsorted(self.starts, self.offsets)
        self._barred = np.zeros(len(token_ids), bool)
        self._barred[self.bounds[1:] - 1] = True
        self._spaced = (
            (self.starts > np.append(-1, self.stops[:-1]))
            | self._barred
            | np.roll(self._barred, 1)
        )
        for line_idx, start, stop in excluded_spans:
            first = np.searchsorted(self.stops, self.offsets[line_idx] + start, "right")
            self._barred[
                first : np.searchsorted(self.starts, self.offsets[line_idx] + stop)
            ] = True

    def lattice(self, crf: SemiMarkovCrf | None = None) -> Lattice:
        """Build the lattice of segments of up to `MAX_ENTITY_TOKENS` tokens, with or without a cue.

        If `crf` is given, prune segments that cannot be on a best path under its weights. Segments are generated in
        batches, so pruning keeps memory usage low even for a table of numbers.
        """
        positions = np.arange(len(self.starts))
        cue_counts = counts_to_offsets(self._is_cue | (self._digits > 0))
        cue_word_counts = counts_to_offsets(self._is_cue)
        line_starts = np.repeat(self.bounds[:-1], np.diff(self.bounds))
        follows_cue = (
            cue_word_counts[:-1]
            > cue_word_counts[np.maximum(positions - MAX_CUE_DISTANCE, line_starts)]
        )
        min_cued_length = np.where(
            follows_cue,
            1,
            np.flatnonzero(np.diff(cue_counts, append=-1))[cue_counts[:-1]]
            + 1
            - positions,
        )
        first_tokens = np.flatnonzero(self._edge > 0)
        start_info = np.array(
            [
                first_tokens,
                min_cued_length[first_tokens],
                *self._words_before(first_tokens, line_starts),
            ]
        )
        if crf:
            max_span_score = len(_SPAN_FEATURES) * crf.weights[
                _UNCUED_SLOT_OFFSET:
            ].max(axis=0)
            start_info = np.hstack(
                [
                    batch[:, self._may_win(crf, max_span_score, *batch)]
                    for batch in _split_into_batches(start_info)
                ]
            )
        segments = []
        for batch in _split_into_batches(start_info):
            for starts, stops, slots in self._segments(*batch):
                keep = crf.promising(slots).any(axis=1) if crf else slice(None)
                segments.append((starts[keep], stops[keep], slots[keep]))
        return Lattice(self.bounds, *map(np.concatenate, zip(*segments)))

    def _may_win(
        self,
        crf: SemiMarkovCrf,
        max_span_score: np.ndarray,
        first: np.ndarray,
        min_cued_length: np.ndarray,
        *context: np.ndarray,
    ) -> np.ndarray:
        """Return False for start tokens that have no cue in range and score too low even with `max_span_score`."""
        slots = (
            _slots(self._opening(first, *context), _OPENING_FEATURES)
            + _UNCUED_SLOT_OFFSET
        )
        return (min_cued_length <= MAX_ENTITY_TOKENS) | crf.promising(
            slots, max_span_score
        ).any(axis=1)

    def _opening(self, first: np.ndarray, *context: np.ndarray) -> list[np.ndarray]:
        left_context = _cross_features(self._outline[first - 1], self._spaced[first])
        return [
            np.zeros_like(first),
            left_context,
            _cross_features(left_context, self._outline[first]),
            *context,
        ]

    def _segments(
        self, first: np.ndarray, min_cued_length: np.ndarray, *context: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (starts, stops, feature slots), extending segments from the `first` tokens one token at a time."""
        shape, coarse_shape, n_digits, n_spaces = np.zeros((4, len(first)), np.int64)
        for length in range(1, MAX_ENTITY_TOKENS + 1):
            can_extend = ~self._barred[first + length - 1]
            (
                first,
                min_cued_length,
                shape,
                coarse_shape,
                n_digits,
                n_spaces,
                *context,
            ) = (
                column[can_extend]
                for column in (
                    first,
                    min_cued_length,
                    shape,
                    coarse_shape,
                    n_digits,
                    n_spaces,
                    *context,
                )
            )
            last = first + length - 1
            has_space = self._spaced[last] & (length > 1)
            shape, coarse_shape = _cross_features(
                shape, self._shape[last] + has_space
            ), _cross_features(coarse_shape, self._outline[last] + has_space)
            n_digits, n_spaces = n_digits + self._digits[last], n_spaces + has_space
            features = [
                *self._opening(first, *context),
                shape,
                coarse_shape,
                _cross_features(n_spaces, length),
                _cross_features(np.minimum(n_digits, 25), self._outline[first]),
                _cross_features(self._outline[first], self._outline[last]),
                self._after(last),
                _cross_features(self._after(last), self._outline[last]),
                *(_cross_features(word, coarse_shape) for word in context),
            ]
            can_end = self._edge[last] == 2
            slots = _slots(
                [feature[can_end] for feature in features],
                _OPENING_FEATURES + _SPAN_FEATURES,
            )
            slots[length < min_cued_length[can_end]] += _UNCUED_SLOT_OFFSET
            yield first[can_end], last[can_end] + 1, slots

    def _after(self, last: np.ndarray) -> np.ndarray:
        """Return a span's right-context feature, which distinguishes a full stop from a dot inside a longer number."""
        is_adjacent = ~self._spaced[last + 1]
        return _cross_features(
            self._outline[last + 1],
            is_adjacent * (1 + self._spaced[(last + 2) % len(self._spaced)]),
        )

    def _words_before(
        self, first: np.ndarray, line_starts: np.ndarray
    ) -> list[np.ndarray]:
        """Return the hashes of the two words preceding each token on its line, skipping non-word tokens."""
        word_positions = np.concatenate([[-1, -1], np.flatnonzero(self._is_word)])
        n_words_before = counts_to_offsets(self._is_word)[first]
        preceding = word_positions[n_words_before + 1], word_positions[n_words_before]
        return [
            np.where(positions >= line_starts[first], self._word[positions], 0)
            for positions in preceding
        ]


def _tokenise(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Return token starts, stops and IDs, plus the vocabulary. Only distinct tokens are processed in Python."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    classes = _character_classes(code_points.max(initial=0)).take(code_points)
    in_token = classes != _SPACE
    in_word = classes == _LETTER_OR_DIGIT
    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    starts = np.flatnonzero(in_token & is_boundary[:-1])
    stops = np.flatnonzero(in_token & is_boundary[1:]) + 1
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(stops - starts) * code_points.itemsize),
        pa.py_buffer(code_points[in_token]),
    ]
    tokens = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    return (
        starts,
        stops,
        tokens.indices.to_numpy(),
        [token.decode("utf-32-le") for token in tokens.dictionary.to_pylist()],
    )


def _character_classes(max_code_point: int) -> np.ndarray:
    """Classify every code point up to `max_code_point`. A newline counts as a symbol because it terminates a line."""
    characters = np.arange(max_code_point + 1, dtype=np.uint32).view("U1")
    is_space = np.strings.isspace(characters) & (characters != "\n")
    return np.select(
        [np.strings.isalnum(characters), is_space], [_LETTER_OR_DIGIT, _SPACE], _SIGN
    ).astype(np.uint8)


def _split_into_batches(start_info: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        start_info, start_info.shape[1] // _START_BATCH_SIZE + 1, axis=1
    )


def _slots(features: Sequence[np.ndarray], feature_ids: Sequence[int]) -> np.ndarray:
    """Hash each feature to a row in the first half of the weight table."""
    slots = [
        _cross_features(feature, feature_id) & (_UNCUED_SLOT_OFFSET - 1)
        for feature, feature_id in zip(features, feature_ids, strict=True)
    ]
    return np.column_stack(slots).astype(np.int32)


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return hashes of the token's word, fine shape and coarse shape; its digit count; whether it can only start (1)
    or also end (2) an entity; whether it is alphabetic; and whether it is a cue word.
    """
    word = token.lower()
    n_digits = sum(map(str.isdigit, token))
    if not token.isalnum():
        shape = coarse_shape = token
    elif n_digits == len(token):
        shape, coarse_shape = f"digits {min(n_digits, 20)}", (
            "long number" if n_digits > 12 else "digits"
        )
    elif n_digits:
        shape, coarse_shape = (
            f"mixed {len(token).bit_length()} {token.isupper()}",
            f"mixed {len(token) > 5}",
        )
    else:
        case = (
            "upper" if token.isupper() else "capital" if token[0].isupper() else "lower"
        )
        shape = coarse_shape = f"{_ROLES.get(word, 'word')} {case}"
    hashes = (
        zlib.crc32(feature.encode())
        for feature in (_ROLES.get(word, word), shape, coarse_shape)
    )
    return (
        *hashes,
        n_digits,
        2 if token.isalnum() else token in "(+",
        token.isalpha(),
        word in CUE_WORDS,
    )


def _cross_features(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return the element-wise hashed cross of two features."""
    return mix64(
        left.view(np.uint64) * GOLDEN_RATIO_64 + np.asarray(right).astype(np.uint64) + 1
    ).view(np.int64)
