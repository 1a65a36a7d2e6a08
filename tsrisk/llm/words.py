"""Vectorised word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Placeholder for a removed passage. It counts as a word, so the surrounding text cannot join into a new passage.
OMISSION_MARKER = "[…]"


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch. Null texts have no words.

    `data` holds the concatenated texts, each terminated by a line feed, and text i starts at byte `offsets[i]`. Word j
    is `data[starts[j]:ends[j]]`, and text i contains words `bounds[i]` to `bounds[i + 1]` (exclusive). With
    `fold_case`, A-Z are lowercased.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_SPACE, fold_case: bool = True
    ):
        self.texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = b"\n".join([*self.texts, b""])
        self.data = data.lower() if fold_case else data
        self.offsets = counts_to_offsets([len(text) + 1 for text in self.texts])
        self._edges = np.flatnonzero(np.diff(self.marks(word_bytes), prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def marks(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in `data` that belong to the given byte class."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def strings(self) -> pa.Array:
        words_and_separators = strings_from_offsets(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def shingles(self, width: int) -> np.ndarray:
        """Hash the shingle of `width` words starting at each word, truncated at the end of its text."""
        combined = self.hashes.copy()
        for step in range(1, width):
            combined *= GOLDEN_RATIO_64
            combined[:-step] += self.hashes[step:] * (self.remaining[:-step] > step)
        return mix64(combined)

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def byte_range(self, text_index: int, start: int, stop: int) -> tuple[int, int]:
        """Return the byte range of words `start` to `stop` (exclusive), relative to the start of their text."""
        first_word = self.bounds[text_index]
        offset = self.offsets[text_index]
        return (
            self.starts[first_word + start] - offset,
            self.ends[first_word + stop - 1] - offset,
        )

    def without(self, text_index: int, spans: list[tuple[int, int]]) -> str:
        """Return the original text with `OMISSION_MARKER` for each word span. Spans must be sorted and disjoint."""
        bounds = [
            0,
            *(
                offset
                for span in spans
                for offset in self.byte_range(text_index, *span)
            ),
            None,
        ]
        return OMISSION_MARKER.join(
            self.texts[text_index][lo:hi].decode(errors="replace")
            for lo, hi in zip(bounds[::2], bounds[1::2])
        )


def counts_to_offsets(counts) -> np.ndarray:
    """Convert counts to cumulative offsets, starting at 0 and ending with the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def merge_spans(spans) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], stop)
        else:
            merged.append((start, stop))
    return merged


def strings_from_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the strings between consecutive offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span by summing the position-salted hashes of its 8-byte chunks."""
    chunk_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = chunk_view[offsets] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(chunks + bytes_left.view(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    tail_offsets = np.repeat(starts[long_spans], tail_counts) + 8 * concat_ranges(
        np.ones_like(tail_counts), tail_counts
    )
    tail_hashes = hash_chunks(
        tail_offsets, np.repeat(ends[long_spans], tail_counts) - tail_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_counts)[:-1]
    )
    return hashes
