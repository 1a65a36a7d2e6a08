"""Remove passages that are exact or near duplicates of text in an earlier document.

1. For each of a few hash functions, group a text's passages into compact windows by MinHash signature.
2. Map each signature shared by several documents to the earliest of them. This step generates no document pairs,
   so a passage that occurs in a million documents costs a million rows.
3. Run an interval join within each document to find passages where enough hashes agree on the source position.
4. Verify these candidates against the source text, using the Jaccard similarity of their shingles.
5. The earliest document with a signature may share only a phrase and mask the true source. So if all of a passage's
   signatures occur elsewhere and it is not a verified exact duplicate, look it up by a hash of the full passage.
6. If a passage still has an unremoved word and shares enough signatures with earlier documents, compare it with all
   distinct earlier occurrences of those signatures, at every offset.

As a result, every exact duplicate is found and every reported passage is verified. A near duplicate can only be missed
when fewer than `min_hashes` of its MinHash values match those of each of its sources.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsrisk.errors import InvalidSettingError
from tsrisk.functions.columns import unique_column_name
from tsrisk.llm.bloom import BloomFilter, bloom_left_join
from tsrisk.llm.columns import with_fields
from tsrisk.llm.compact_windows import compact_windows, compare_passages
from tsrisk.llm.passage_tiles import find_similar_passages
from tsrisk.llm.tasks import list_column, make_text_udf
from tsrisk.llm.words import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    counts_to_offsets,
    merge_spans,
    concat_ranges,
    mix64,
)
from tsrisk.storage import Store, scratch_tables, materialise


@dataclass(frozen=True)
class PassageSearchConfig:
    """Passages of `passage_words` words are duplicates when they share `percent` of their `shingle_words`-grams.

    A pair is compared if `min_hashes` of `n_hashes` MinHash values match. Defaults give 97% recall at the threshold.
    """

    passage_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    n_hashes: int = 4
    min_hashes: int = 2

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.passage_words
            and 1 <= self.min_hashes <= self.n_hashes
        ):
            raise InvalidSettingError(
                "A passage must hold a shingle, and min_hashes must be from 1 to n_hashes."
            )

    @property
    def width(self) -> int:
        """Number of shingles per passage."""
        return self.passage_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages from each full `text` that also occur in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace, with A-Z case-folded. Adds `n_words`, `n_repeated` (words removed),
    `repeated_spans` (half-open word ranges), `source_ids` (the earlier documents), `is_source` (whether a later
    document duplicates a passage of this one) and `clean_text`, where an omission marker replaces each span.

    Null texts, texts shorter than a passage and rows with a null id are left unchanged. Duplicates within a document,
    or between rows with the same id, are ignored; such rows are each cleaned the same way. Only documents that share a
    signature are shuffled, and every group is either one document's intervals (bounded by its length) or one tile.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    key, repeats, is_source = (
        unique_column_name(docs, name) for name in ("document", "repeats", "is_source")
    )
    with scratch_tables(docs.sparkSession) as scratch:
        with scratch_tables(docs.sparkSession) as step_store:
            windows = scratch(_find_shared_windows(texts, config, step_store))
        with scratch_tables(docs.sparkSession) as step_store:
            candidates = step_store(
                _find_candidate_intervals(
                    windows.drop("text_hash", "signature", "stretch"), config
                )
            )
            compared = step_store(_verify_candidates(texts, candidates, config))
            matches = compared.select("doc_id", "text_hash", F.inline("verified"))
            matches = scratch(
                matches.unionByName(_find_exact_duplicates(compared, step_store))
            )
        matches = matches.unionByName(
            scratch(
                _find_remaining_duplicates(texts, windows, matches, config, scratch)
            )
        )
        duplicates = matches.select(
            "doc_id",
            F.struct("text_hash", "source_id", "first", "stop").alias("repeat"),
        )
        combined = duplicates.unionByName(
            matches.select(F.col("source_id").alias("doc_id")), allowMissingColumns=True
        )
        per_doc = combined.groupBy("doc_id").agg(
            F.collect_set("repeat"), F.bool_or(F.isnull("repeat"))
        )
        per_doc = materialise(per_doc.toDF(key, repeats, is_source))

    dedup_udf = make_text_udf(
        "n_words long, n_repeated long, repeated_spans array<struct<start: int, stop: int>>, "
        "source_ids array<long>, clean_text string",
        lambda texts, repeats: _remove_duplicate_spans(texts, repeats, config),
    )
    joined = bloom_left_join(
        docs.withColumn(key, F.col("doc_id").cast("long")), per_doc, key
    )
    joined = joined.withColumn(key, F.when(F.size(repeats) > 0, F.xxhash64("text")))
    text_repeats = F.filter(repeats, lambda repeat: repeat["text_hash"] == F.col(key))
    coalesced = {
        "is_source": F.coalesce(is_source, F.lit(False)),
        "clean_text": F.coalesce("clean_text", "text"),
    }
    return (
        with_fields(joined, dedup_udf("text", text_repeats))
        .withColumns(coalesced)
        .drop(key, repeats, is_source)
    )


def _find_shared_windows(
    texts: DataFrame, config: PassageSearchConfig, scratch: Store
) -> DataFrame:
    """Return windows whose signature occurs in several documents, with the earliest one and the offset (`shift`)."""
    windows_udf = make_text_udf(
        "windows array<struct<function: long, signature: long, stretch: long, root: int, first: int, stop: int>>",
        lambda batch: _compute_windows(batch, config),
    )
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    windows = scratch(
        with_fields(hashed, windows_udf("text")).select(
            "doc_id", "text_hash", F.inline("windows")
        )
    )
    aggs = (
        F.min("doc_id").alias("source_id"),
        F.min_by("root", "doc_id").alias("at"),
        F.max("doc_id").alias("last"),
    )
    sources = scratch(
        windows.groupBy("signature").agg(*aggs).where("source_id < last").drop("last")
    )
    # Neither join input is grouped, so adaptive query execution can split the skewed partition of a hot signature.
    shared = (
        BloomFilter(sources, "signature")
        .possible_hits(windows)
        .join(sources, "signature")
    )
    return shared.withColumn("shift", F.expr("at - root")).drop("at", "root")


def _find_candidate_intervals(
    windows: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Run the interval join as a sweep line over each document's window endpoints.

    Returns ranges [`first`, `stop`) of passage starts where `min_hashes` windows agree on `source_id` and `shift`.
    Ranges where every hash function's window is shared with some other document are returned with both columns null.
    """
    per_doc = windows.groupBy("doc_id").agg(
        F.collect_set(F.struct(*windows.drop("doc_id").columns)).alias("own")
    )
    sweep_keys = F.expr(
        "if(source_id < doc_id, array(NULL, struct(source_id, shift)), array(NULL))"
    )
    endpoints = F.expr(
        "array(struct(first AS at, 1 AS step), struct(stop AS at, -1 AS step))"
    )
    events = (
        per_doc.select("doc_id", F.inline("own"))
        .withColumn("lane", F.explode(sweep_keys))
        .select("doc_id", "lane.*", F.inline(endpoints))
        .groupBy("doc_id", "source_id", "shift", "at")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
    )
    window_spec = Window.partitionBy("doc_id", "source_id", "shift").orderBy("at")
    threshold = F.when(F.isnull("source_id"), config.n_hashes).otherwise(
        config.min_hashes
    )
    return (
        events.withColumn("spare", F.sum("step").over(window_spec) - threshold)
        .where("(spare >= 0) != (spare - step >= 0)")
        .withColumn("stop", F.lead("at").over(window_spec))
        .withColumn("first", F.greatest("at", -F.col("shift")))
        .where("spare >= 0 AND first < stop")
        .select("doc_id", "source_id", "shift", "first", "stop")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Join each candidate's source shingles to its document and compare the passages."""

    def prefilter_texts(id_col: str) -> DataFrame:
        doc_ids = candidates.select(F.col(id_col).alias("doc_id")).dropna().distinct()
        return BloomFilter(doc_ids, "doc_id").possible_hits(texts)

    shingle_udf = make_text_udf(
        "shingles array<long>", lambda batch: _compute_shingles(batch, config)
    )
    sources = with_fields(prefilter_texts("source_id"), shingle_udf("text")).selectExpr(
        "doc_id AS source_id", "shingles"
    )
    source_span = F.expr(
        f"slice(shingles, first + shift + 1, stop - first + {config.width - 1})"
    )
    joined = candidates.join(sources.hint("merge"), "source_id").withColumn(
        "shingles", source_span
    )
    intervals = joined.unionByName(
        candidates.where("source_id IS NULL"), allowMissingColumns=True
    )
    interval = F.struct("source_id", "first", "stop", "shingles")
    per_doc = intervals.groupBy("doc_id").agg(
        F.collect_set(interval).alias("intervals")
    )
    compare_udf = make_text_udf(
        "verified array<struct<source_id: long, first: int, stop: int>>, "
        "unsettled array<struct<passage: long, first: int, stop: int>>",
        lambda batch, intervals: _compare_candidates(batch, intervals, config),
    )
    compared = with_fields(
        prefilter_texts("doc_id").join(per_doc, "doc_id"),
        compare_udf("text", "intervals"),
    )
    return compared.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "verified", "unsettled"
    )


def _find_exact_duplicates(compared: DataFrame, scratch: Store) -> DataFrame:
    passages = compared.select("doc_id", "text_hash", F.inline("unsettled"))
    id_ranges = passages.groupBy("passage").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")
    )
    sources = scratch(id_ranges.where("source_id < last").drop("last"))
    matches = (
        BloomFilter(sources, "passage").possible_hits(passages).join(sources, "passage")
    )
    return matches.where("source_id < doc_id").drop("passage")


def _find_remaining_duplicates(
    texts: DataFrame,
    windows: DataFrame,
    matches: DataFrame,
    config: PassageSearchConfig,
    scratch: Store,
) -> DataFrame:
    """Find near duplicates of sources other than a signature's earliest occurrence. Identical spans are used once."""
    queries = scratch(_find_unresolved_windows(windows, matches, config))
    stats = scratch(
        queries.groupBy("signature").agg(
            F.max("doc_id").alias("last"), F.count("*").alias("n_seeking")
        )
    )
    sources = (
        BloomFilter(stats, "signature")
        .possible_hits(windows)
        .join(stats, "signature")
        .where("doc_id < last")
    )
    earliest = F.min(F.struct("doc_id", "text_hash", "first", "stop")).alias("earliest")
    sources = scratch(
        sources.groupBy("signature", "stretch")
        .agg(earliest)
        .select("signature", "earliest.*")
    )
    sizes = (
        sources.groupBy("signature")
        .agg(F.count("*").alias("n_offered"))
        .join(stats.drop("last"), "signature")
    )
    combined = queries.withColumn("seeks", F.lit(True)).unionByName(
        sources.withColumn("seeks", F.lit(False))
    )
    combined = combined.join(scratch(sizes), "signature")
    window_struct = F.struct(*combined.drop("doc_id").columns)
    per_doc = scratch(
        combined.groupBy("doc_id").agg(F.collect_set(window_struct).alias("wanted"))
    )

    spans_udf = make_text_udf(
        "stretches array<struct<signature: long, n_seeking: long, n_offered: long, "
        "seeks: boolean, first: int, shingles: array<long>>>",
        lambda batch, text_windows: _stretches(batch, text_windows, config),
    )
    docs = BloomFilter(per_doc, "doc_id").possible_hits(texts).join(per_doc, "doc_id")
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    text_windows = F.filter(
        "wanted", lambda window: window["text_hash"] == F.col("text_hash")
    )
    spans = with_fields(docs, spans_udf("text", text_windows)).select(
        "doc_id", "text_hash", F.inline("stretches")
    )
    return find_similar_passages(spans, config.width, config.percent)


def _find_unresolved_windows(
    windows: DataFrame, matches: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Narrow windows to passages that have an unremoved word and `min_hashes` signatures from earlier documents."""

    def narrow(intervals: pa.Array) -> pa.Array:
        return _narrow_windows(intervals, config)

    combined = windows.where("source_id < doc_id").unionByName(
        matches, allowMissingColumns=True
    )
    per_text = combined.groupBy("doc_id", "text_hash").agg(
        F.expr("collect_set(struct(signature, first, stop)) AS own")
    )
    narrow_udf = F.arrow_udf(
        narrow, "array<struct<signature: long, first: int, stop: int>>"
    ).asNondeterministic()
    return per_text.withColumn("own", narrow_udf("own")).select(
        "doc_id", "text_hash", F.inline("own")
    )


def _narrow_windows(intervals: pa.Array, config: PassageSearchConfig) -> pa.Array:
    """Narrow each text's windows to unresolved passages. Null-signature intervals mark starts of known duplicates."""
    flat = intervals.flatten()
    length = config.passage_words
    signatures, firsts, stops = (
        flat.field(name).fill_null(0).to_numpy()
        for name in ("signature", "first", "stop")
    )
    is_window = flat.field("signature").is_valid().to_numpy(zero_copy_only=False)

    def count_overlaps(
        range_starts: np.ndarray, range_stops: np.ndarray, size: int
    ) -> np.ndarray:
        return np.cumsum(
            np.bincount(range_starts, minlength=size)
            - np.bincount(range_stops, minlength=size)
        )

    narrowed = [np.empty((3, 0), np.int32)]
    offsets = counts_to_offsets(intervals.value_lengths().to_numpy())
    for a, b in pairwise(offsets):
        windows = a + np.flatnonzero(is_window[a:b])
        repeats = a + np.flatnonzero(~is_window[a:b])
        size = stops[a:b].max() + length
        starts = np.flatnonzero(
            count_overlaps(firsts[windows], stops[windows], size) >= config.min_hashes
        )
        retained_cumsum = counts_to_offsets(
            count_overlaps(firsts[repeats], stops[repeats] + length - 1, size) == 0
        )
        starts = starts[retained_cumsum[starts + length] > retained_cumsum[starts]]
        low, high = np.searchsorted(starts, [firsts[windows], stops[windows]])
        non_empty = low < high
        narrowed.append(
            np.array(
                [
                    windows[non_empty],
                    starts[low[non_empty]],
                    starts[high[non_empty] - 1] + 1,
                ],
                np.int32,
            )
        )
    rows, first, stop = np.hstack(narrowed)
    return list_column(
        {"signature": signatures[rows], "first": first, "stop": stop},
        np.searchsorted(rows, offsets),
    )


def _stretches(texts: pa.Array, windows: pa.Array, config: PassageSearchConfig) -> dict:
    words = TokenizedTexts(texts)
    flat = windows.flatten()
    counts = windows.value_lengths().to_numpy()
    firsts, stops = (flat.field(name).to_numpy() for name in ("first", "stop"))
    lengths = stops - firsts + config.width - 1
    positions = concat_ranges(np.repeat(words.bounds[:-1], counts) + firsts, lengths)
    shingles = list_column(
        words.shingles(config.shingle_words)[positions].view(np.int64),
        counts_to_offsets(lengths),
    )
    fields = {
        name: flat.field(name)
        for name in ("signature", "n_seeking", "n_offered", "seeks", "first")
    }
    return {
        "stretches": list_column(
            fields | {"shingles": shingles}, counts_to_offsets(counts)
        )
    }


def _compute_windows(texts: pa.Array, config: PassageSearchConfig) -> dict:
    words = TokenizedTexts(texts)
    shingles = words.shingles(config.shingle_words)
    text_starts = words.bounds[:-1]
    text_stops = words.bounds[1:] - config.shingle_words + 1
    windows = []
    for hash_id, seed in enumerate(
        np.arange(config.n_hashes, dtype=np.uint64) * GOLDEN_RATIO_64
    ):
        hashes = mix64(shingles + seed)
        roots, firsts, stops = compact_windows(
            hashes, text_starts, text_stops, config.width
        ).T
        windows.append(
            [
                np.full_like(roots, hash_id),
                hashes[roots].view(np.int64),
                roots,
                firsts,
                stops,
            ]
        )
    windows = np.hstack(windows)
    hash_ids, signatures, roots, firsts, stops = windows[
        :, np.argsort(windows[2], kind="stable")
    ]
    span_hashes = _hash_shingle_spans(shingles, firsts, stops + config.width - 1)
    fields = {"function": hash_ids, "signature": signatures, "stretch": span_hashes}
    return {
        "windows": _group_by_text(words, fields, root=roots, first=firsts, stop=stops)
    }


def _hash_shingle_spans(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent polynomial hash of each span of shingles."""
    powers = np.cumprod(np.full(len(shingles), GOLDEN_RATIO_64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(shingles * powers))
    inverse_powers = np.cumprod(
        np.full(len(shingles), pow(int(GOLDEN_RATIO_64), -1, 1 << 64), np.uint64)
    )
    return ((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]).view(
        np.int64
    )


def _compute_shingles(texts: pa.Array, config: PassageSearchConfig) -> dict:
    words = TokenizedTexts(texts)
    is_complete = words.remaining >= config.shingle_words
    shingles = words.shingles(config.shingle_words)[is_complete].view(np.int64)
    return {
        "shingles": list_column(
            shingles, counts_to_offsets(words.count_per_text(is_complete))
        )
    }


def _compare_candidates(
    texts: pa.Array, intervals: pa.Array, config: PassageSearchConfig
) -> dict:
    words = TokenizedTexts(texts)
    flat = intervals.flatten()
    shingles = words.shingles(config.shingle_words)
    text_indices = np.repeat(np.arange(len(texts)), intervals.value_lengths())
    source_ids, firsts, stops = (
        flat.field(name).fill_null(0).to_numpy()
        for name in ("source_id", "first", "stop")
    )
    span_starts = words.bounds[text_indices] + firsts
    counts = np.clip(
        words.counts[text_indices] - firsts - config.passage_words + 1,
        0,
        stops - firsts,
    )
    has_no_source = flat.field("source_id").is_null().to_numpy(zero_copy_only=False)
    is_unresolved = np.zeros(len(shingles), bool)
    is_unresolved[concat_ranges(span_starts, counts * has_no_source)] = True

    src_spans = flat.field("shingles")
    lengths = src_spans.value_lengths().fill_null(0).to_numpy()
    counts = np.clip(lengths - config.width + 1, 0, counts)
    doc_spans = np.append(shingles.view(np.int64), 0).take(
        concat_ranges(span_starts, lengths), mode="clip"
    )
    starts = concat_ranges(span_starts, counts)
    offsets = concat_ranges(counts_to_offsets(lengths)[:-1], counts)
    equal, similar = compare_passages(
        doc_spans, src_spans.flatten().to_numpy(), offsets, config.width, config.percent
    )
    is_unresolved[starts[equal]] = False
    unresolved = np.flatnonzero(is_unresolved)
    return {
        "verified": _encode_runs(
            words, starts[similar], "source_id", np.repeat(source_ids, counts)[similar]
        ),
        "unsettled": _encode_runs(
            words,
            unresolved,
            "passage",
            _hash_passages(shingles, unresolved, config.width),
        ),
    }


def _hash_passages(shingles: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += shingles[offset:].take(starts)
    return hashes.view(np.int64)


def _encode_runs(
    words: TokenizedTexts, starts: np.ndarray, field: str, values: np.ndarray
) -> pa.Array:
    """Run-length encode consecutive starts with the same value as [`first`, `stop`) ranges per text."""
    is_new = np.ones(len(starts), bool)
    is_new[1:] = (
        (np.diff(values) != 0)
        | (np.diff(starts) != 1)
        | (np.diff(words.owners[starts]) != 0)
    )
    return _group_by_text(
        words,
        {field: values[is_new]},
        first=starts[is_new],
        stop=starts[np.roll(is_new, -1)] + 1,
    )


def _group_by_text(
    words: TokenizedTexts, fields: dict, **positions: np.ndarray
) -> pa.Array:
    """Group structs already ordered by text into an array column, making word positions relative to each text."""
    text_indices = words.owners[positions["first"]]
    relative = {
        name: (absolute - words.bounds[text_indices]).astype(np.int32)
        for name, absolute in positions.items()
    }
    return list_column(
        fields | relative, np.searchsorted(text_indices, np.arange(len(words.bounds)))
    )


def _remove_duplicate_spans(
    texts: pa.Array, repeats: pa.Array, config: PassageSearchConfig
) -> dict:
    words = TokenizedTexts(texts, fold_case=False)
    repeats = [row or [] for row in repeats.to_pylist()]
    spans = [
        merge_spans(
            (run["first"], run["stop"] + config.passage_words - 1) for run in row
        )
        for row in repeats
    ]
    return {
        "n_words": words.counts,
        "n_repeated": [
            sum(stop - start for start, stop in row_spans) for row_spans in spans
        ],
        "repeated_spans": spans,
        "source_ids": [sorted({run["source_id"] for run in row}) for row in repeats],
        "clean_text": [
            words.without(i, row_spans) if row_spans else None
            for i, row_spans in enumerate(spans)
        ],
    }
