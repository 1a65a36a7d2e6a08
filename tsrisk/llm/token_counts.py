"""Count unigram tokens without materialising them.

A unigram tokenizer segments text into the vocabulary pieces with the highest total score. An Aho-Corasick automaton
finds every piece ending at each position, and the Viterbi recurrence tracks only the best score and its token count,
so no lattice or backtracking is needed.
"""

import math
import re
from collections.abc import Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tsrisk.errors import InvalidSettingError
from tsrisk.llm.columns import with_fields
from tsrisk.llm.tasks import broadcast_model, make_text_udf
from tsrisk.llm.words import counts_to_offsets, strings_from_offsets

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for an unknown character.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

# Limits for the per-worker token count cache: number of words, and word length in characters.
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_LENGTH = 32
# Use larger slices than usual because each distinct word is looked up only once per slice.
SLICE_BYTES = 4 << 20


class UnigramCounter:
    """Token counter for a unigram model with the given piece `scores`. Pieces use literal spaces, not `SPACE_MARKER`.

    Ties go to the segmentation whose last piece starts earliest. With `byte_fallback`, an out-of-vocabulary character
    counts as one token per UTF-8 byte; otherwise, a run of such characters counts as one unknown token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normaliser: SentencePieceProcessor = None,
    ):
        if " " not in scores or any(re.search("[^ ] ", piece) for piece in scores):
            raise InvalidSettingError(
                "A space must be a piece, and no piece may reach from one word into the next."
            )
        self.pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.characters = frozenset(piece for piece in scores if len(piece) == 1)
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        self.normaliser = normaliser
        self.remembered = {}

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> "UnigramCounter":
        """Load the pieces, scores and normalisation rules from a SentencePiece model file as a unigram model.

        A BPE model's scores are its negated merge ranks. It is treated as a unigram model with those scores, so the
        segmentation can differ from that of its own encoder.
        """
        model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        piece_ids = range(model.get_piece_size())
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            i
            for i in piece_ids
            if not any(is_special(i) for is_special in special_token_checks)
        )
        scores = {
            model.id_to_piece(i).replace(SPACE_MARKER, " "): model.get_score(i)
            for i in regular_ids
        }
        return cls(scores, any(model.is_byte(i) for i in piece_ids), model)

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text.

        No piece crosses the start of a run of spaces, so texts are split there and each distinct word is counted once.
        """
        encoded = [self._normalise(text or "").encode() for text in texts.to_pylist()]
        data = b"".join(encoded)
        offsets = counts_to_offsets([len(text) for text in encoded])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(strings_from_offsets(data, word_offsets))
        word_ids = words.indices.to_numpy()
        counts = self._count_distinct(
            words.dictionary.to_numpy(zero_copy_only=False), np.bincount(word_ids) > 1
        )
        return np.diff(
            counts_to_offsets(counts[word_ids])[np.searchsorted(word_offsets, offsets)]
        )

    def count_word(self, word: str) -> int:
        if not self.characters.issuperset(word):
            return self._count_with_unknowns(word)
        best_scores = [0.0] + [-math.inf] * len(word)
        counts = [0] * (len(word) + 1)
        for last, (length, score) in self.pieces.iter(word):
            stop = last + 1
            score += best_scores[stop - length]
            if score > best_scores[stop]:
                best_scores[stop], counts[stop] = score, counts[stop - length] + 1
        return counts[-1]

    def _count_with_unknowns(self, word: str) -> int:
        """Run the Viterbi recurrence with an extra candidate for each out-of-vocabulary character."""
        edges = [
            (last + 1, last + 1 - length, score, False)
            for last, (length, score) in self.pieces.iter(word)
        ]
        edges += [
            (i + 1, i, self.unknown_score, True)
            for i, char in enumerate(word)
            if char not in self.characters
        ]
        paths = [(0.0, 0, False)] + [(-math.inf, 0, False)] * len(word)
        for stop, start, score, is_unknown in sorted(edges):
            best_score, count, prev_is_unknown = paths[start]
            if best_score + score > paths[stop][0]:
                unknown_count = (
                    len(word[start].encode())
                    if self.byte_fallback
                    else not prev_is_unknown
                )
                paths[stop] = (
                    best_score + score,
                    count + (unknown_count if is_unknown else 1),
                    is_unknown,
                )
        return paths[-1][1]

    def _count_distinct(self, words: np.ndarray, is_repeated: np.ndarray) -> np.ndarray:
        counts = np.array([self.remembered.get(word, 0) for word in words], np.int64)
        cache_miss = counts == 0
        counts[cache_miss] = [self.count_word(word) for word in words[cache_miss]]
        if len(self.remembered) < MAX_CACHED_WORDS:
            new_entries = zip(
                words[cache_miss & is_repeated],
                counts[cache_miss & is_repeated].tolist(),
            )
            self.remembered.update(
                (word, count)
                for word, count in new_entries
                if len(word) <= MAX_CACHED_WORD_LENGTH
            )
        return counts

    def _normalise(self, text: str) -> str:
        return (
            text
            if self.normaliser is None
            else self.normaliser.normalize(text).replace(SPACE_MARKER, " ")
        )


def count_tokens(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text` excluding special tokens, or 0 for null or empty text.

    Rows of any length are processed independently, without a shuffle. Invalid UTF-8 bytes count as replacement
    characters. Only the vocabulary is broadcast.
    """
    counter_bc = broadcast_model(docs.sparkSession, counter)
    count_udf = make_text_udf(
        "n_tokens long",
        lambda texts: {"n_tokens": counter_bc.value.count_texts(texts)},
        SLICE_BYTES,
    )
    return with_fields(docs, count_udf(F.make_valid_utf8("text")))
