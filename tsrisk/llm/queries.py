"""Corpus operators exposed as jobs over a data directory, using the production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.errors import InvalidSettingError
from tsrisk.llm.decontamination import decontaminate
from tsrisk.llm.jaccard_join import SimilarityConfig, cluster_by_jaccard
from tsrisk.llm.mixing import compute_mixing_rates
from tsrisk.llm.pii import PII_PATTERNS, default_pii_model, redact_personal_data
from tsrisk.llm.quality_classifier import (
    classify_by_site,
    fit_quality_model,
    with_text_log_odds,
)
from tsrisk.llm.quality_rules import (
    BASE_POLICY,
    compute_ablations,
    apply_policy,
    evaluate_rules,
)
from tsrisk.llm.substring_dedup import remove_repeated_passages
from tsrisk.llm.tables import read_corpus_table, read_documents
from tsrisk.llm.token_counts import UnigramCounter, count_tokens
from tsrisk.llm.toxicity import fit_toxicity_model, score_toxicity
from tsrisk.llm.url_filter import SiteRule, filter_urls
from tsrisk.sources.tables import create_empty_table, require_inputs
from tsrisk.storage import materialise

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
TOKENIZER_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7
SITE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched word count, spans and benchmark items."""
    overlap_df = decontaminate(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        _format_struct_array(F.col("hit_spans"), "start", "stop").alias("spans"),
    )


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates so that each language's expected token share matches `LANGUAGE_WEIGHTS`."""
    docs = read_documents(spark, data_dir)
    rates_df = compute_mixing_rates(
        docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS
    )
    posteriors = (
        F.coalesce(F.col("posterior")[lang], F.lit(0.0)).alias(f"p_{lang}")
        for lang in LANGUAGE_WEIGHTS
    )
    return rates_df.select(
        "doc_id", "n_tokens", "domain", *posteriors, "rate", "n_copies"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality, using `source` as host and `lang` as path."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    log_odds_df = materialise(
        with_text_log_odds(docs, model).select(
            "doc_id", "source", "lang", "text_log_odds"
        )
    )
    classified_df = classify_by_site(
        log_odds_df, model, host=F.col("source"), path=F.col("lang")
    )
    return classified_df.select(
        "doc_id", "text_log_odds", "host_rate", "path_rate", "score", "kept"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, linking texts at 90% Jaccard similarity of word trigrams."""
    return cluster_by_jaccard(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=3, percent=90)
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count tokens per document with a SentencePiece vocabulary, loaded from `TOKENIZER_DIR` by default."""
    if model_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InvalidSettingError(
                f"Pass model_path, or set TOKENIZER_DIR to the folder with {TOKENIZER_FILE}."
            )
        model_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts_df = count_tokens(
        read_documents(spark, data_dir), UnigramCounter.from_sentencepiece(model_path)
    )
    return counts_df.select("doc_id", "source", "lang", "n_tokens")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key metrics, failed-rule bitmask, and results under the base and standard policies."""
    return apply_policy(evaluate_rules(read_documents(spark, data_dir))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "failed_bits",
        F.array_join("failed", ",").alias("failed_rules"),
        "policy",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy and rule, count the documents and words that disabling the rule would recover."""
    return compute_ablations(evaluate_rules(read_documents(spark, data_dir)))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the exact pattern matches, plus a list of all spans."""
    redacted_df = redact_personal_data(
        read_documents(spark, data_dir), default_pii_model()
    )
    exact = F.filter("spans", lambda span: span["exact"])
    counts = {
        kind: F.size(exact) - F.size(F.array_remove(exact["kind"], kind))
        for kind in PII_PATTERNS
    }
    return redacted_df.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        F.sha2(_format_struct_array(exact, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_struct_array(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a deterministic third of the ids out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_struct_array(F.col("passages"), "start", "stop").alias("passages"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's passages of 50+ words that duplicate an earlier document, and its cleaned text's hash."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_repeated",
        ((F.col("n_repeated") > 0) | F.col("is_source")).alias("shares_passage"),
        _format_struct_array(F.col("repeated_spans"), "start", "stop").alias("spans"),
        "source_ids",
        F.sha2("clean_text", 256).alias("clean_sha256"),
    )


def page_verdicts(
    spark: SparkSession, data_dir: str, blocklist: str | DataFrame | None = None
) -> DataFrame:
    """Allow or block each page according to `SITE_RULES`, falling back to the blocklist.

    `blocklist` is either a path to text files with one URL per line, or a DataFrame with a `url` column.
    """
    if isinstance(blocklist, str):
        require_inputs(spark, {"blocklist": blocklist})
        blocklist = spark.read.text(blocklist).select(F.trim("value").alias("url"))
    pages = read_corpus_table(spark, data_dir, "pages")
    result = filter_urls(
        pages,
        create_empty_table(spark, "url string") if blocklist is None else blocklist,
        SITE_RULES,
    )
    return result.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def _format_struct_array(structs: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            structs, lambda item: F.concat_ws(":", *(item[name] for name in fields))
        ),
        ",",
    )
