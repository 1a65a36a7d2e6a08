"""Detect toxic passages as maximal-scoring segments, a technique from sequence analysis.

Each word is scored by its log-odds of toxic versus clean use, smoothed with a Dirichlet prior; neutral words score
slightly below zero. A single linear scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean text of n words,
about K * n * exp(-lambda * s) segments reach score s by chance (Karlin and Altschul, 1990), which makes passages
comparable across documents of any length.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.llm.columns import sigmoid, with_fields
from tsrisk.llm.learning import MAX_LABELLED, fit_logistic, sample_labelled_texts
from tsrisk.llm.tasks import list_column, broadcast_model, make_text_udf
from tsrisk.llm.words import ALPHANUMERIC, TokenizedTexts
from tsrisk.storage import scratch_tables

# Dirichlet pseudocount per word, split between the classes in proportion to their total word counts.
PRIOR_COUNT = 2.0
# Critical value of the likelihood-ratio statistic (G-test) at p = 0.001.
MIN_ASSOCIATION = 10.83
MAX_LEXICON_WORDS = 100_000
MAX_WORD_CHARS = 64
NUM_FOLDS = 4
# E-value threshold for a significant passage. The E-value is the expected number of segments scoring at least as high
# in clean text of the same length.
SIGNIFICANCE = 0.05

_SEGMENTS_SCHEMA = "array<struct<start: int, stop: int, score: double>>"


@dataclass(frozen=True)
class Lexicon:
    """Words associated with toxic text, their positive `scores`, and the default score for all other words."""

    words: pa.Array
    scores: np.ndarray
    other_score: float

    def segments(self, words: TokenizedTexts) -> list[list[tuple[int, int, float]]]:
        """Return the maximal-scoring segments of each text."""
        lexicon_indices = (
            pc.index_in(words.strings(), self.words).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(lexicon_indices >= 0)
        scores = self.scores[lexicon_indices[positions]]
        offsets = np.searchsorted(positions, words.bounds)
        return [
            (
                find_maximal_segments(
                    (positions[lo:hi] - text_start).tolist(),
                    scores[lo:hi].tolist(),
                    self.other_score,
                )
                if lo < hi
                else []
            )
            for text_start, lo, hi in zip(words.bounds, offsets, offsets[1:])
        ]


@dataclass(frozen=True)
class NullDistribution:
    """Extreme-value model of clean text, with `rate` segments per word and an exponential score `decay`."""

    rate: float
    decay: float

    def surprise(self, score: Column) -> Column:
        """Return the negative log E-value of `score` for a clean text of `n_words` words."""
        return self.decay * score - F.log(self.rate * (F.col("n_words") + 1))

    def passages(self) -> Column:
        with_e_values = F.transform(
            "segments",
            lambda seg: seg.withField("e_value", F.exp(-self.surprise(seg["score"]))),
        )
        return F.filter(
            with_e_values, lambda passage: passage["e_value"] <= SIGNIFICANCE
        )

    def features(self) -> list[Column]:
        """Return two features: asinh of the summed negative log E-values, and log1p of the best segment score.

        The sum covers the significant passages, falling back to the best segment if there are none.
        """
        best_score = F.coalesce(F.array_max("segments.score"), F.lit(0.0))
        total = F.aggregate(
            self.passages(),
            F.lit(0.0),
            lambda acc, passage: acc + self.surprise(passage["score"]),
        )
        return [
            F.asinh(F.coalesce(F.nullif(total, F.lit(0.0)), self.surprise(best_score))),
            F.log1p(best_score),
        ]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    weights: tuple[float, ...]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> ToxicityModel:
    """Fit a model predicting `labels.toxic` on at most `max_labelled` documents, deduplicated by text.

    A lexicon's in-sample scores are optimistically biased, so the null distribution and the logistic calibration are
    fitted on out-of-fold scores: each fold is scored with a lexicon built from the other folds. If there are no
    labelled rows, every text containing words scores 0.5.
    """
    sample = (
        sample_labelled_texts(docs, labels, "toxic", max_labelled)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    with scratch_tables(docs.sparkSession) as scratch:
        sample = scratch(
            sample.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)))
        )
        words, fold_freqs, fold_totals = _count_document_frequencies(sample)
        doc_freqs = fold_freqs.sum(axis=0)
        totals = fold_totals.sum(axis=0)
        lexicon = _build_lexicon(words, doc_freqs, totals)
        out_of_fold_lexicons = [
            _build_lexicon(
                words, doc_freqs - fold_freqs[fold], totals - fold_totals[fold]
            )
            for fold in range(NUM_FOLDS)
        ]
        segments_df = scratch(
            _scan_segments(sample, out_of_fold_lexicons, F.col("fold")).drop("text")
        )

        doc_score = F.aggregate(
            "segments.score", F.lit(0.0), lambda acc, x: acc + x
        ).cast("decimal(28, 9)")
        clean_totals = (
            segments_df.where("label = 0")
            .agg(F.sum("n_words"), F.sum(F.size("segments")), F.sum(doc_score))
            .first()
        )
        n_words, n_segments, score_sum = (float(value or 0) for value in clean_totals)
        # Smooth with one pseudo-segment, using the theoretical rate and decay for exact log-odds.
        rate = (n_segments + 1) / (n_words - 1 / lexicon.other_score)
        null_distribution = NullDistribution(rate, (n_segments + 1) / (score_sum + 1))
        rows = np.array(
            sorted(segments_df.select("label", *null_distribution.features()).collect())
        ).reshape(-1, 3)
    intercept, weights = fit_logistic(rows[:, 1:], rows[:, 0])
    return ToxicityModel(lexicon, null_distribution, intercept, tuple(weights.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Scan each full `text` and add `n_words`, `segments`, the significant `passages`, and a `score` from 0 to 1.

    Segments and passages have `start` and `stop` word offsets and a `score`; passages also have an `e_value`. Words are
    runs of letters, digits and non-ASCII characters, with A-Z lowercased. Text that is null or has no words scores 0.
    Ties go to the shorter segment. Scoring depends only on the text, so duplicates score the same, and it requires no
    shuffle.
    """
    log_odds = sum(
        (weight * x for weight, x in zip(model.weights, model.chance.features())),
        F.lit(model.intercept),
    )
    score = F.when(F.col("n_words") > 0, sigmoid(log_odds)).otherwise(0.0)
    return _scan_segments(docs, [model.lexicon], F.lit(0)).withColumns(
        {"passages": model.chance.passages(), "score": score}
    )


def find_maximal_segments(
    positions: list[int], scores: list[float], other_score: float
) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (start, stop, score), in linear time.

    The sequence has positive `scores` at `positions` and `other_score` elsewhere. Each candidate stores the cumulative
    score before and after it, and a link to the nearest earlier candidate that starts at a lower cumulative score. If a
    new candidate also ends higher than the linked one, it is merged with that candidate and all those in between.
    """
    stack, positive_sum = [], 0.0
    for i, (position, score) in enumerate(zip(positions, scores)):
        start, low = position, positive_sum + (position - i) * other_score
        high, link = low + score, len(stack) - 1
        positive_sum += score
        while link >= 0:
            prev_start, _, prev_low, prev_high, prev_link = stack[link]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del stack[link:]
            link = prev_link
        stack.append((start, position + 1, low, high, link))
    return [(start, stop, high - low) for start, stop, low, high, _ in stack]


def _scan_segments(
    docs: DataFrame, lexicons: list[Lexicon], lexicon_index: Column
) -> DataFrame:
    lexicons_bc = broadcast_model(docs.sparkSession, lexicons)

    def scan_batch(texts: pa.Array, lexicon_indices: pa.Array) -> dict:
        n_words = np.zeros(len(texts), np.int64)
        segments = {}
        for i, lexicon in enumerate(lexicons_bc.value):
            rows = np.flatnonzero(lexicon_indices.to_numpy() == i)
            words = TokenizedTexts(texts.take(rows), ALPHANUMERIC)
            n_words[rows] = words.counts
            segments.update(zip(rows.tolist(), lexicon.segments(words)))
        return {
            "n_words": n_words,
            "segments": [segments[row] for row in range(len(texts))],
        }

    return with_fields(
        docs,
        make_text_udf(f"n_words long, segments {_SEGMENTS_SCHEMA}", scan_batch)(
            "text", lexicon_index
        ),
    )


def _count_document_frequencies(
    sample: DataFrame,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return candidate words, document frequencies by [fold, label, word], and all-word totals by [fold, label]."""

    def extract_distinct_words(texts: pa.Array) -> dict:
        words = TokenizedTexts(texts, ALPHANUMERIC)
        encoded = pc.dictionary_encode(words.strings())
        _, unique_indices = np.unique(
            words.owners * len(encoded.dictionary) + encoded.indices.to_numpy(),
            return_index=True,
        )
        offsets = np.searchsorted(
            words.owners[unique_indices], np.arange(len(texts) + 1)
        )
        return {
            "words": list_column(
                encoded.take(unique_indices).dictionary_decode(), offsets
            )
        }

    words_df = with_fields(
        sample, make_text_udf("words array<string>", extract_distinct_words)("text")
    )
    count_columns = {
        f"uses_{fold}_{label}": (fold, label)
        for fold in range(NUM_FOLDS)
        for label in (0, 1)
    }
    count_exprs = [
        F.expr(f"count_if(fold = {fold} AND label = {label}) AS {name}")
        for name, (fold, label) in count_columns.items()
    ]
    # The rollup's grand total row has a null word and sorts first.
    table = (
        words_df.select("fold", "label", F.explode("words").alias("word"))
        .rollup("word")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("all"), *count_exprs)
        .where(f"word IS NULL OR toxic > 1 AND length(word) <= {MAX_WORD_CHARS}")
        .orderBy(F.isnotnull("word"), F.expr("toxic * toxic / `all`").desc(), "word")
        .limit(MAX_LEXICON_WORDS + 1)
        .toArrow()
    )
    doc_freqs = np.array([table[name].to_numpy() for name in count_columns]).reshape(
        NUM_FOLDS, 2, len(table)
    )
    return (
        table["word"].combine_chunks()[1:].cast(pa.large_string()),
        doc_freqs[..., 1:],
        doc_freqs[..., :1].sum(axis=2),
    )


def _build_lexicon(
    words: pa.Array, doc_freqs: np.ndarray, totals: np.ndarray
) -> Lexicon:
    """Select the words that are significantly more frequent in toxic texts, and pool the rest under one score."""
    class_priors = ((totals + 1) / (totals + 1).sum())[:, None]
    smoothed = (doc_freqs + PRIOR_COUNT * class_priors) / class_priors
    scores = np.log(smoothed[1] / smoothed[0])
    expected = np.maximum(doc_freqs.sum(axis=0), 1) * class_priors
    g_statistic = 2 * (doc_freqs * np.log(np.maximum(doc_freqs, 1) / expected)).sum(
        axis=0
    )
    selected = (g_statistic >= MIN_ASSOCIATION) & (scores > 0) & (doc_freqs[1] > 1)
    clean_other_prob, toxic_other_prob = 1 - doc_freqs[:, selected].sum(axis=1) / (
        totals + 1
    )
    return Lexicon(
        words.filter(selected),
        scores[selected],
        min(math.log(toxic_other_prob / clean_other_prob), -1e-3),
    )
