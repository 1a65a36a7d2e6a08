"""Resample a corpus to target domain weights using soft domain assignments. Runs entirely in the JVM.

A naive Bayes classifier trained on a labelled table gives each document a posterior over the domains. A document with
t tokens, posterior p and sampling rate r contributes r * t * p[d] expected tokens to domain d. Projected gradient
descent finds the non-negative rates r that minimise the squared error between these totals and the targets.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.errors import InvalidSettingError
from tsrisk.functions.columns import unique_column_name
from tsrisk.llm.columns import with_fields
from tsrisk.llm.learning import MAX_LABELLED
from tsrisk.operators.skew import join_lookup
from tsrisk.storage import scratch_tables, materialise

logger = logging.getLogger(__name__)

# Number of feature hashing buckets. Bounds the size of the classifier's broadcast table.
NUM_BUCKETS = 1 << 15
# Fixed-point unit for log-likelihoods. Storing them as integers makes sums independent of aggregation order.
LOG_UNIT = 1e-6
POSTERIOR_DIGITS = 4


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model. `likelihoods` has one row per observed word `bucket` and a `log_<n>` column for domain n."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    likelihoods: DataFrame


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as gradient steps, with the target and expected token counts per domain."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, ...], ...] = ()
    wanted: tuple[float, ...] = ()
    expected: tuple[float, ...] = ()

    def rate(self, posterior: Column) -> Column:
        """Compute a document's sampling rate by replaying the gradient steps, clipping to [0, max_rate] after each."""

        def apply_step(rate: Column, step: Column) -> Column:
            updated_rate = sum(
                (posterior[n] * step[n] for n in range(len(self.wanted))), rate
            )
            return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(self.max_rate))

        steps = F.from_json(
            F.lit(str([list(step) for step in self.steps])), "array<array<double>>"
        )
        return F.aggregate(
            steps, F.lit(float(min(self.start, self.max_rate))), apply_step
        )


def fit_domain_classifier(
    labelled: DataFrame, domains: Sequence[str], max_labelled: int = MAX_LABELLED
) -> DomainClassifier:
    """Fit a naive Bayes classifier on (`text`, `domain`) rows, ignoring null or unlisted domains.

    Trains on about `max_labelled` rows, stratified equally by domain and sampled by a hash of the text. A domain with
    no training words cannot be predicted and is dropped, unless no domain has any.
    """
    if not domains:
        raise InvalidSettingError("Name at least one domain.")
    examples = labelled.select("text", F.col("domain").cast("string")).where(
        F.col("domain").isin(*domains)
    )
    domain_sizes = dict(examples.groupBy("domain").count().collect())
    fractions = [
        F.when(F.col("domain") == name, max_labelled / len(domain_sizes) / size)
        for name, size in domain_sizes.items()
    ]
    sample = examples.where(
        _deterministic_uniform(F.col("text")) < F.coalesce(*fractions, F.lit(0.0))
    )
    words = sample.select("domain", F.explode(_tokenize()).alias("word"))
    count_aggs = [
        F.count_if(F.col("domain") == name).alias(f"count_{n}")
        for n, name in enumerate(domains)
    ]
    counts = materialise(
        words.groupBy(_hash_bucket(F.col("word")).alias("bucket")).agg(*count_aggs)
    )
    vocab_size, *totals = counts.agg(
        F.count("*"), *(F.sum(f"count_{n}") for n in range(len(domains)))
    ).first()

    domain_indices = [n for n, total in enumerate(totals) if total] or range(
        len(domains)
    )
    log_probs = (
        F.log((F.col(f"count_{n}") + 0.5) / ((totals[n] or 1) + 0.5 * vocab_size))
        for n in domain_indices
    )
    columns = [
        F.round(log_prob / LOG_UNIT).cast("long").alias(f"log_{n}")
        for n, log_prob in enumerate(log_probs)
    ]
    names = tuple(domains[n] for n in domain_indices)
    log_priors = tuple(math.log(domain_sizes.get(name, 0) + 1) for name in names)
    return DomainClassifier(names, log_priors, counts.select("bucket", *columns))


def compute_domain_memberships(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return `text_hash`, `n_rows`, `n_tokens` and the domain `posterior` for each distinct `doc_id` and text.

    The full text is lowercased and split on whitespace. Because words are not independent, the log-likelihood of n
    tokens is divided by sqrt(n), which avoids overconfident predictions for short or mixed-domain texts. Texts that
    are null, empty or entirely out of vocabulary get the prior.
    """
    domain_indices = range(len(classifier.domains))
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _tokenize().alias("words")
    )
    words = texts.select(
        "doc_id", "text_hash", F.posexplode_outer("words").alias("place", "word")
    )
    bucketed = words.withColumn(
        "bucket", F.when(F.col("word").isNotNull(), _hash_bucket(F.col("word")))
    )
    doc_totals = (
        bucketed.join(F.broadcast(classifier.likelihoods), "bucket", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_rows"),
            F.count("place").alias("n_words"),
            *(F.sum(f"log_{n}").alias(f"log_{n}") for n in domain_indices),
        )
        .withColumn("n_tokens", F.expr("n_words DIV n_rows"))
    )
    scale = LOG_UNIT / F.sqrt(F.greatest("n_tokens", F.lit(1)))
    logits = [
        F.coalesce(f"log_{n}", F.lit(0)) / F.col("n_rows") * scale
        + classifier.log_priors[n]
        for n in domain_indices
    ]
    return (
        doc_totals.withColumn("logs", F.array(*logits))
        .withColumn(
            "odds",
            F.array(
                *(F.exp(F.col("logs")[n] - F.array_max("logs")) for n in domain_indices)
            ),
        )
        .withColumn("total", sum(F.col("odds")[n] for n in domain_indices))
        .withColumn(
            "posterior",
            F.transform(
                "odds", lambda odds: F.round(odds / F.col("total"), POSTERIOR_DIGITS)
            ),
        )
        .select("doc_id", "text_hash", "n_rows", "n_tokens", "posterior")
    )


def fit_mixture(
    memberships: DataFrame,
    weights: Sequence[float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> Mixture:
    """Fit sampling rates that split `budget` times the corpus token count across domains in proportion to `weights`.

    Each domain's squared error is normalised by its original token count, so a step size of 1 is stable. Documents
    with the same posterior get the same updates and are pre-aggregated. Each step is then one aggregation that collects
    only per-domain totals to the driver. Iteration stops when the totals converge to within `tolerance`. If the targets
    are infeasible under `max_rate`, the closest fit is returned and a warning is logged.
    """
    domain_indices = range(len(weights))
    with scratch_tables(memberships.sparkSession) as scratch:
        token_count = F.sum(F.col("n_tokens") * F.col("n_rows")).alias("tokens")
        tokens_by_posterior = scratch(memberships.groupBy("posterior").agg(token_count))

        def sum_domain_tokens(rate: Column) -> tuple[float, ...]:
            weighted = tokens_by_posterior.select(
                "posterior", (F.col("tokens") * rate).alias("tokens")
            )
            totals = weighted.agg(
                *(
                    F.sum(F.col("tokens") * F.col("posterior")[n])
                    for n in domain_indices
                )
            ).first()
            return tuple(total or 0.0 for total in totals)

        baseline = sum_domain_tokens(F.lit(1.0))
        active_weights = [
            weight if size else 0.0 for weight, size in zip(weights, baseline)
        ]
        targets = tuple(
            budget * sum(baseline) * weight / (sum(active_weights) or 1)
            for weight in active_weights
        )
        expected, steps = tuple(min(budget, max_rate) * size for size in baseline), ()
        while len(steps) < max_steps:
            steps += (
                tuple(
                    round((a - b) / (size or 1), 9)
                    for a, b, size in zip(targets, expected, baseline)
                ),
            )
            previous, expected = expected, sum_domain_tokens(
                Mixture(budget, max_rate, steps, targets).rate(F.col("posterior"))
            )
            if math.dist(previous, expected) <= tolerance * sum(targets):
                break
    if math.dist(targets, expected) > 0.01 * sum(targets):
        logger.warning(
            "The mixture misses its targets: %s tokens are expected instead of %s.",
            expected,
            targets,
        )
    return Mixture(budget, max_rate, steps, targets, expected)


def compute_mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = math.inf,
    seed: int = 0,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Return the `compute_domain_memberships` rows with the most likely `domain`, sampling `rate` and `n_copies`.

    `posterior` is converted to a map keyed by domain. `n_copies` is the rate stochastically rounded with a seeded hash,
    so its expected value equals the rate. Ties between domains resolve to the first in `weights`. Weights of domains
    absent from the corpus are redistributed to the others. Texts without tokens get rate 0, and null ids are treated
    as regular ids. Rates are uncapped unless `max_rate` is set, so rare domains are upsampled as much as needed.
    """
    if (
        min(weights.values(), default=0) < 0
        or not sum(weights.values()) > 0
        or budget <= 0
        or max_rate <= 0
    ):
        raise InvalidSettingError(
            "Weights must not be negative or all 0, and budget and max_rate must be above 0."
        )
    classifier = fit_domain_classifier(labelled, list(weights), max_labelled)
    memberships = materialise(compute_domain_memberships(docs, classifier))
    mixture = fit_mixture(
        memberships, [weights[name] for name in classifier.domains], budget, max_rate
    )
    names = F.lit(list(classifier.domains))
    posterior = F.col("posterior")
    return (
        memberships.withColumn(
            "rate",
            F.when(F.col("n_tokens") > 0, mixture.rate(posterior)).otherwise(0.0),
        )
        .withColumn(
            "n_copies",
            F.floor(
                F.col("rate")
                + _deterministic_uniform(
                    F.lit(seed), F.col("doc_id"), F.col("text_hash")
                )
            ),
        )
        .withColumn(
            "domain",
            F.element_at(
                names, F.array_position(posterior, F.array_max(posterior)).cast("int")
            ),
        )
        .withColumn("posterior", F.map_from_arrays(names, posterior))
    )


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Replicate each row according to `compute_mixing_rates`, adding `domain`, `rate` and a 1-based `copy` index.

    Duplicate input rows are each replicated `n_copies` times, since each was counted when fitting the rates.
    """
    join_key = unique_column_name(docs, "document")
    sampling_col = unique_column_name(docs, "drawn")
    selected_rates = rates.where("n_copies > 0").select(
        F.struct("doc_id", "text_hash").alias(join_key),
        F.struct("domain", "rate", "n_copies").alias(sampling_col),
    )
    keyed_docs = docs.withColumn(
        join_key, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    resampled = join_lookup(
        keyed_docs, materialise(selected_rates), [join_key]
    ).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col(sampling_col)["n_copies"]))
    )
    return with_fields(resampled, F.col(sampling_col).dropFields("n_copies")).drop(
        join_key, sampling_col
    )


def _tokenize() -> Column:
    """Lowercase and split `text`. Whitespace is normalised first because a single-character split avoids a regex."""
    text = F.lower("text")
    for whitespace in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _hash_bucket(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(NUM_BUCKETS - 1)


def _deterministic_uniform(*columns: Column) -> Column:
    """Hash the columns to a uniform value in [0, 1), so task retries produce the same result."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
