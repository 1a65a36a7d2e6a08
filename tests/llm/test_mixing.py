from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    random_words,
    split_on_whitespace,
    read_parquet_rows,
    with_conflicting_columns,
)
from tsrisk.errors import InvalidSettingError
from tsrisk.llm.mixing import (
    compute_domain_memberships,
    fit_domain_classifier,
    fit_mixture,
    compute_mixing_rates,
    resample,
)
from tsrisk.llm.queries import LANGUAGE_WEIGHTS, language_mixture
from tsrisk.llm.tables import read_documents
from tsrisk.sources.tables import create_local_table

DOCS_SCHEMA = "doc_id long, text string, domain string"


@pytest.mark.parametrize(
    ("weights", "reachable"), [((0.3, 0.3, 0.4), True), ((0.0, 0.02, 0.98), False)]
)
def test_rates_match_per_document_projected_gradient_descent(
    spark, caplog, weights, reachable
):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.2, 0.1, 0.05], 300)
    token_counts = rng.integers(1, 500, 300)
    rows = [
        (1, n_tokens, posterior)
        for n_tokens, posterior in zip(token_counts.tolist(), posteriors.tolist())
    ]
    memberships_df = create_local_table(
        spark, rows, "n_rows long, n_tokens long, posterior array<double>"
    )
    mixture = fit_mixture(memberships_df, weights, max_steps=15)

    rates = np.ones(300)
    target_tokens = np.array(weights) * token_counts.sum()
    for _ in mixture.steps:
        rates = np.clip(
            rates
            + posteriors
            @ (
                (target_tokens - rates * token_counts @ posteriors)
                / (token_counts @ posteriors)
            ),
            0,
            4,
        )
    assert [
        rate
        for (rate,) in memberships_df.select(mixture.rate(F.col("posterior"))).collect()
    ] == pytest.approx(rates, abs=1e-6)
    assert (mixture.expected == pytest.approx(target_tokens, rel=0.01)) == reachable
    assert ("misses its targets" in caplog.text) != reachable
    assert reachable or (rates.min(), rates.max()) == (0, 4)


def test_classifier_is_accurate_on_held_out_documents_and_runs_in_jvm(
    spark, medium_data, capsys
):
    docs = read_documents(spark, medium_data).withColumn("domain", F.col("lang"))
    classifier = fit_domain_classifier(
        docs.where("doc_id % 2 = 0"), list(LANGUAGE_WEIGHTS), max_labelled=120
    )
    memberships_df = compute_domain_memberships(
        docs.where("doc_id % 2 = 1"), classifier
    )
    rows = memberships_df.join(docs, "doc_id").collect()
    assert (
        np.mean(
            [classifier.domains[np.argmax(row.posterior)] == row.lang for row in rows]
        )
        > 0.9
    )
    memberships_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_edge_cases_mixed_domain_texts_and_missing_domain(spark):
    words_by_domain = {
        "low": random_words(1, 40, "abc"),
        "high": random_words(2, 40, "xyz"),
    }
    rows = [
        (doc_id, " ".join(words_by_domain[domain][doc_id % 9 :]), domain)
        for doc_id, domain in enumerate(["low"] * 30 + ["high"] * 10)
    ]
    rows += [
        (50, f"{words_by_domain['low'][20]} {words_by_domain['high'][20]}", None),
        *((None, text, "other") for text in EDGE_CASE_TEXTS[:-1]),
    ]
    docs = with_conflicting_columns(
        create_local_table(spark, rows + rows[-12:], DOCS_SCHEMA)
    )
    rates_df = compute_mixing_rates(docs, docs, {"low": 1, "high": 1, "absent": 5})
    rates_by_key = {(row.doc_id, row.n_tokens): row for row in rates_df.collect()}
    assert (
        0.2 < rates_by_key[50, 2].posterior["low"] < 0.9
        and rates_by_key[None, 0].rate == 0
    )
    token_totals = [
        F.sum(F.expr(f"rate * n_rows * n_tokens * posterior['{domain}']"))
        for domain in words_by_domain
    ]
    assert list(rates_df.agg(*token_totals).first()) == pytest.approx(
        [sum(len(split_on_whitespace(row[1])) for row in rows + rows[-12:]) / 2] * 2,
        rel=0.01,
    )

    resampled_rows = resample(docs, rates_df).collect()
    assert (
        len(resampled_rows)
        == rates_df.agg(F.sum(F.expr("n_rows * n_copies"))).first()[0]
    )
    assert Counter(row.copy for row in resampled_rows if row.doc_id == 39) == {
        n + 1: 2 for n in range(rates_by_key[39, 37].n_copies)
    }
    assert_conflicting_columns_preserved(resampled_rows)


def test_upsamples_rare_domain_to_target_weight(spark):
    texts = {
        "common": " ".join(random_words(1, 40, "abc")),
        "rare": " ".join(random_words(2, 40, "xyz")),
    }
    domains = ["common"] * 196 + ["rare"] * 4
    docs = create_local_table(
        spark,
        [(doc_id, texts[domain], domain) for doc_id, domain in enumerate(domains)],
        DOCS_SCHEMA,
    )
    rates_df = compute_mixing_rates(docs, docs, {"common": 0.8, "rare": 0.2})
    assert [
        row.rate for row in rates_df.where("doc_id >= 196").collect()
    ] == pytest.approx([10] * 4, rel=0.01)
    assert resample(docs, rates_df).where("doc_id >= 196").count() == pytest.approx(
        40, abs=4
    )


def test_rejects_invalid_weights(spark):
    docs = create_local_table(spark, [], DOCS_SCHEMA)
    for weights in ({}, {"a": 0}, {"a": 2, "b": -1}):
        with pytest.raises(InvalidSettingError):
            compute_mixing_rates(docs, docs, weights)


def test_job_meets_targets_for_true_languages_regardless_of_partitioning(
    spark, medium_data, configure
):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(medium_data, "documents")
    }
    rows = collect_sorted_tuples(
        language_mixture(spark, medium_data), "doc_id", "n_tokens", "rate", "n_copies"
    )
    assert len(rows) == len(lang_by_doc_id) and all(
        0 <= rate <= 4 and abs(n_copies - rate) < 1 for *_, rate, n_copies in rows
    )
    total_tokens = sum(n_tokens for _, n_tokens, _, _ in rows)
    for lang, weight in LANGUAGE_WEIGHTS.items():
        lang_tokens = sum(
            n_tokens * rate
            for doc_id, n_tokens, rate, _ in rows
            if lang_by_doc_id[doc_id] == lang
        )
        assert lang_tokens / total_tokens == pytest.approx(weight, abs=0.02)
    configure("spark.sql.shuffle.partitions", 7)
    assert (
        collect_sorted_tuples(
            language_mixture(spark, medium_data),
            "doc_id",
            "n_tokens",
            "rate",
            "n_copies",
        )
        == rows
    )
