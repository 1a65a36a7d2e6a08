"""Remove benchmark passages from training text to prevent test set leakage."""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsrisk.errors import InvalidSettingError
from tsrisk.functions.columns import unique_column_name
from tsrisk.llm.bloom import bloom_left_join
from tsrisk.llm.columns import with_fields
from tsrisk.llm.suffix_automaton import SuffixAutomaton
from tsrisk.llm.tasks import broadcast_model, make_text_udf
from tsrisk.llm.words import ALPHANUMERIC, GOLDEN_RATIO_64, TokenizedTexts, merge_spans
from tsrisk.storage import materialise

SHARD_BYTES = 4 << 20

_HITS_SCHEMA = "array<struct<start: int, stop: int, matched: int, item_id: string>>"
_RESULT_SCHEMA = (
    "n_words long, n_hit long, longest_match long, item_ids array<string>, "
    "hit_spans array<struct<start: int, stop: int>>, clean_text string"
)


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for flagging benchmark matches and rejecting contaminated documents.

    A match must be at least `match_words` long or cover at least `item_coverage` of its item's words. A document is
    rejected if more than `document_coverage` of its words are in such matches.
    """

    match_words: int = 10
    item_coverage: float = 1.0
    document_coverage: float = 0.5

    def __post_init__(self):
        if self.match_words < 1 or not 0 < self.item_coverage <= 1:
            raise InvalidSettingError(
                "A match needs at least one word, and an item coverage above 0 and at most 1."
            )

    def window(self, n_item_words: int) -> int:
        return min(
            self.match_words, math.ceil(round(self.item_coverage * n_item_words, 9))
        )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find and remove passages of `benchmark` (`item_id`, `text`) in each document's `text`.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Adds `n_words`, `n_hit` (words
    inside matches), `longest_match`, `item_ids` (sorted strings), `hit_spans` (half-open word ranges), `clean_text`
    (each span replaced by an omission marker) and `kept`.

    Null or empty texts have no words and are kept unchanged. Items without words match nothing, duplicate items count
    once, and items with a null id are removed from the text but not listed. Duplicate documents get the same result.

    Benchmark items are compiled into a suffix automaton that scans each text within its partition, without a shuffle.
    A benchmark larger than `shard_bytes` is hash-partitioned into shards of about that size. Each shard takes one pass
    over the corpus, and only one shard's automaton is in memory at a time. Sharding does not affect the result.
    """
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where("text != ''")
        .distinct()
    )
    (total_bytes,) = items.agg(F.sum(F.octet_length("text"))).first()
    n_shards = max(math.ceil((total_bytes or 0) / shard_bytes), 1)

    def broadcast_matcher(shard: int) -> Broadcast:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).toArrow()
        return broadcast_model(docs.sparkSession, ItemMatcher(shard_items, thresholds))

    def materialise_shard_hits(shard: int) -> DataFrame:
        shard_matcher = broadcast_matcher(shard)
        try:
            return materialise(_find_hits_by_text(docs, shard_matcher))
        finally:
            shard_matcher.destroy()

    digest_col = unique_column_name(docs, "digest")
    prior_hits_col = unique_column_name(docs, "earlier_hits")
    if n_shards == 1:
        docs = docs.withColumn(prior_hits_col, F.lit(None).cast(_HITS_SCHEMA))
    else:
        hits = reduce(DataFrame.union, map(materialise_shard_hits, range(1, n_shards)))
        hits_by_text = materialise(
            hits.groupBy("digest")
            .agg(F.collect_list("hit"))
            .toDF(digest_col, prior_hits_col)
        )
        docs = bloom_left_join(
            docs.withColumn(digest_col, F.sha2("text", 256)), hits_by_text, digest_col
        )
    final_matcher = broadcast_matcher(0)
    clean_udf = make_text_udf(
        _RESULT_SCHEMA,
        lambda texts, prior_hits: _decontaminate_batch(
            final_matcher.value, texts, prior_hits
        ),
    )
    result_columns = {
        "clean_text": F.coalesce("clean_text", "text"),
        "kept": F.col("n_hit") <= thresholds.document_coverage * F.col("n_words"),
    }
    return (
        with_fields(docs, clean_udf("text", prior_hits_col))
        .withColumns(result_columns)
        .drop(digest_col, prior_hits_col)
    )


class ItemMatcher:
    """A word-level suffix automaton over benchmark items, with its vocabulary and prefilter tables."""

    def __init__(self, items: pa.Table, thresholds: ContaminationThresholds):
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded = pc.dictionary_encode(words.strings().cast(pa.large_binary()))
        symbols = encoded.indices.to_pylist()
        window_sizes = [thresholds.window(count) for count in words.counts.tolist()]
        self.item_ids = items["item_id"].to_pylist()
        self.symbols = {
            word: symbol for symbol, word in enumerate(encoded.dictionary.to_pylist())
        }
        self.automaton = SuffixAutomaton(
            [symbols[a:b] for a, b in pairwise(words.bounds)], window_sizes
        )

        self.slot_bits = (16 * len(symbols) + 1).bit_length()
        self.neighbours = np.zeros(1 << self.slot_bits, bool)
        self.neighbours[self._pair_slots(words)] = True
        self.shortest_window = np.full(1 << self.slot_bits, 255, np.uint8)
        word_window_sizes = np.repeat(
            np.minimum(window_sizes, 255), words.counts
        ).astype(np.uint8)
        np.minimum.at(
            self.shortest_window, self._slots(words.hashes), word_window_sizes
        )

    def hits(self, words: TokenizedTexts) -> list[list[tuple]]:
        """Return each text's matching windows as (start, stop, full match length, item id) tuples."""
        hits_by_text = [[] for _ in words.texts]
        for start, stop in self._stretches(words):
            text_idx = words.owners[start]
            offset = int(start - words.bounds[text_idx])
            spans = zip(
                words.starts[start:stop].tolist(), words.ends[start:stop].tolist()
            )
            matches = self.automaton.scan(
                [self.symbols.get(words.data[a:b], -1) for a, b in spans]
            )
            hits_by_text[text_idx] += [
                (offset + a, offset + b, length, self.item_ids[item])
                for a, b, length, item in matches
            ]
        return hits_by_text

    def _stretches(self, words: TokenizedTexts) -> np.ndarray:
        """Return the candidate word ranges that could contain a matching window.

        A match cannot span a bigram that occurs in no benchmark item, so the input is split at those bigrams.
        Segments shorter than the minimum window size of their words are skipped.
        """
        is_segment_start = np.ones(len(words.starts), bool)
        is_segment_start[1:] = ~self.neighbours[self._pair_slots(words)] | (
            words.remaining[:-1] == 1
        )
        starts = np.flatnonzero(is_segment_start)
        lengths = np.diff(starts, append=len(is_segment_start))
        min_lengths = np.minimum.reduceat(
            self.shortest_window[self._slots(words.hashes)], starts
        )
        return np.column_stack([starts, starts + lengths])[lengths >= min_lengths]

    def _pair_slots(self, words: TokenizedTexts) -> np.ndarray:
        return self._slots(words.hashes[:-1] * GOLDEN_RATIO_64 + words.hashes[1:])

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.slot_bits)).view(np.int64)


def _find_hits_by_text(docs: DataFrame, matcher: Broadcast) -> DataFrame:
    hits_udf = make_text_udf(
        f"hits {_HITS_SCHEMA}",
        lambda texts: {"hits": matcher.value.hits(TokenizedTexts(texts, ALPHANUMERIC))},
    )
    scanned = docs.select(
        F.sha2("text", 256).alias("digest"), hits_udf("text").alias("found")
    )
    return scanned.select("digest", F.explode("found.hits").alias("hit")).distinct()


def _decontaminate_batch(
    matcher: ItemMatcher, texts: pa.Array, prior_hits: pa.Array
) -> dict:
    words = TokenizedTexts(texts, ALPHANUMERIC)
    hits = matcher.hits(words)
    for text_hits, prior_text_hits in zip(hits, prior_hits.to_pylist()):
        text_hits += [tuple(hit.values()) for hit in prior_text_hits or ()]
    spans = [
        merge_spans((start, stop) for start, stop, _, _ in text_hits)
        for text_hits in hits
    ]
    return {
        "n_words": words.counts,
        "n_hit": [
            sum(stop - start for start, stop in text_spans) for text_spans in spans
        ],
        "longest_match": [
            max((length for _, _, length, _ in text_hits), default=0)
            for text_hits in hits
        ],
        "item_ids": [
            sorted({item_id for *_, item_id in text_hits} - {None})
            for text_hits in hits
        ],
        "hit_spans": spans,
        "clean_text": [
            words.without(i, text_spans) if text_spans else None
            for i, text_spans in enumerate(spans)
        ],
    }
