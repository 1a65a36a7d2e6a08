"""Text style metrics computed in a single pass, shared by the quality rules and the classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tsrisk.llm.tasks import make_text_udf
from tsrisk.llm.words import GOLDEN_RATIO_64, TokenizedTexts, byte_class, hash_spans

REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3

TEXT_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that the text has twice or more, the first included",
    "n_lines": "lines with a word",
    "n_stutters": "words that equal the word before",
    "n_short_words": "words of up to three bytes, as function words mostly are",
    "n_letterless_words": "words without a letter; every non-ASCII character counts as one",
    "n_capitals": "characters A-Z",
    "n_digits": "characters 0-9",
    "n_stops": "full stops and question marks",
    "n_exclamations": "exclamation marks",
    "n_controls": "ASCII control characters other than white space",
}

_CHARACTER_CLASSES = {
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_stops": byte_class(rb"[.?]"),
    "n_exclamations": byte_class(rb"!"),
    "n_controls": byte_class(rb"[\x00-\x08\x0E-\x1F\x7F]"),
}
_LETTER = byte_class(rb"[A-Za-z\x80-\xFF]")
_CONTINUATION = byte_class(rb"[\x80-\xBF]")
_LINE_FEED = byte_class(rb"\n")


def compute_text_metrics(text_col: str) -> Column:
    """Return a struct of case-sensitive `TEXT_METRICS` over each full text. All metrics are 0 for null text."""
    return make_text_udf(
        ", ".join(f"{name} long" for name in TEXT_METRICS), _compute_batch_metrics
    )(text_col)


def _compute_batch_metrics(texts: pa.Array) -> dict:
    words = TokenizedTexts(texts, fold_case=False)
    lengths = words.ends - words.starts
    word_bytes = np.bincount(words.owners, lengths, len(texts)).astype(np.int64)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - _count_bytes(words, _CONTINUATION),
        "n_repeat_words": words.count_per_text(_repeated_window_mask(words)),
        "n_stutters": words.count_per_text(
            (words.hashes[:-1] == words.hashes[1:]) & (words.remaining[:-1] > 1)
        ),
        "n_short_words": words.count_per_text(lengths <= SHORT_WORD_BYTES),
        "n_letterless_words": words.count_per_text(
            ~np.logical_or.reduceat(words.marks(_LETTER), words.starts)
        ),
        **{
            name: _count_bytes(words, byte_table)
            for name, byte_table in _CHARACTER_CLASSES.items()
        },
        **_line_counts(words),
    }


def _count_bytes(words: TokenizedTexts, byte_table: bytes) -> np.ndarray:
    return np.diff(
        np.searchsorted(np.flatnonzero(words.marks(byte_table)), words.offsets)
    )


def _line_counts(words: TokenizedTexts) -> dict:
    ends = np.flatnonzero(words.marks(_LINE_FEED))
    starts = np.append(0, ends[:-1] + 1)
    first_words = np.searchsorted(words.starts, starts)
    has_words = np.diff(first_words, append=len(words.starts)) > 0
    text_ids = words.owners[first_words[has_words]]
    _, unique_indices = np.unique(
        _text_scoped_keys(
            text_ids, hash_spans(words.data, starts[has_words], ends[has_words])
        ),
        return_index=True,
    )
    n_lines, n_distinct = (
        np.bincount(ids, minlength=len(words.texts))
        for ids in (text_ids, text_ids[unique_indices])
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _repeated_window_mask(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    keys = _text_scoped_keys(words.owners, words.shingles(REPEAT_WINDOW))[starts]
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(words.starts), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _text_scoped_keys(text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt each hash with its text index so that keys only match within the same text."""
    return hashes + text_ids.view(np.uint64) * GOLDEN_RATIO_64
