import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    assert_conflicting_columns_preserved,
    read_parquet_rows,
    with_conflicting_columns,
)
from tsrisk.llm.learning import sample_labelled_texts
from tsrisk.llm.quality_classifier import (
    QualityModel,
    classify_by_site,
    fit_quality_model,
    with_text_log_odds,
)
from tsrisk.llm.queries import document_quality
from tsrisk.llm.tables import read_corpus_table
from tsrisk.llm.url_filter import url_host, url_path
from tsrisk.operators.skew import BLOCK_ROWS_SETTING
from tsrisk.sources.tables import create_local_table

NEUTRAL_MODEL = QualityModel(0.0, (), 0.0)


def classify(spark, rows):
    pages_df = create_local_table(
        spark, rows, "name string, url string, text_log_odds double"
    ).repartition(3)
    classified_df = classify_by_site(
        pages_df, NEUTRAL_MODEL, url_host(F.col("url")), url_path(F.col("url"))
    )
    return {
        row["name"]: row for row in classified_df.where("name IS NOT NULL").collect()
    }


def pages(url, n_good, n_bad):
    return [(None, url, 9.0)] * n_good + [(None, url, -9.0)] * n_bad


@pytest.mark.parametrize("salted", [False, True])
def test_site_prior_resolves_ambiguous_texts_and_is_shrunk_for_sparse_sites(
    spark, configure, salted
):
    if salted:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        configure(BLOCK_ROWS_SETTING, 50)
    rows = (
        pages("http://good/a", 95, 5)
        + pages("http://good/b", 90, 10)
        + pages("http://good/ads", 5, 35)
    )
    rows += (
        pages("http://bad/a", 5, 95)
        + pages("http://bad/b", 10, 90)
        + pages("http://sparse/a", 1, 0)
    )
    probe_urls = [
        "good/a",
        "good/ads",
        "good/new",
        "bad/a",
        "bad/new",
        "sparse/a",
        "unknown/a",
    ]
    results = classify(
        spark,
        [
            *rows,
            *((url, f"http://{url}", 0.0) for url in probe_urls),
            ("clear", "http://bad/a", 9.0),
        ],
    )
    assert [results[url].kept for url in probe_urls[:5]] == [
        True,
        False,
        True,
        False,
        False,
    ]
    assert results["unknown/a"].score == pytest.approx(211 / 451, abs=0.01)
    assert (
        results["unknown/a"].score < results["sparse/a"].score < results["good/a"].score
    )
    assert results["clear"].kept


def test_shrinkage_strength_is_learned_from_corpus(spark):
    rng = random.Random(3)

    def estimate_small_host_rate(sample_rate):
        rows = [*pages("http://small/", 4, 0), ("probe", "http://small/", 0.0)]
        for host in range(400):
            rate = sample_rate()
            rows += [
                (None, f"http://{host}/{n % 2}", 9.0 if rng.random() < rate else -9.0)
                for n in range(30)
            ]
        return classify(spark, rows)["probe"].host_rate

    assert estimate_small_host_rate(lambda: rng.betavariate(2, 2)) == pytest.approx(
        (4 + 2) / (4 + 4), abs=0.04
    )
    assert estimate_small_host_rate(lambda: 0.5) == pytest.approx(0.5, abs=0.03)


def test_classifies_edge_case_texts_without_labels(spark):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    model = fit_quality_model(
        docs_df,
        create_local_table(spark, [(None, 1), (1, None)], "doc_id long, quality int"),
    )
    null_col = F.lit(None).cast("string")
    rows = classify_by_site(
        with_text_log_odds(docs_df, model), model, null_col, null_col
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        (row.score, row.kept)
        == ((0.5, True) if (row.text or "").strip() else (0, False))
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_accuracy_on_held_out_documents(spark, medium_data):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    train_df = sample_labelled_texts(docs_df, labels_df, "quality", 200)
    model = fit_quality_model(docs_df, labels_df, max_labelled=200)
    classified_df = classify_by_site(
        with_text_log_odds(docs_df, model), model, F.col("source"), F.col("lang")
    )
    held_out_df = classified_df.join(labels_df, "doc_id").join(
        train_df, "doc_id", "left_anti"
    )
    accuracy = dict(
        held_out_df.groupBy("quality")
        .agg(F.expr("avg(int(int(kept) = quality))"))
        .collect()
    )
    assert train_df.count() == 200 and accuracy[1] >= 0.99 and accuracy[0] >= 0.9


def test_job_scores_every_document(spark, small_data):
    predictions = {
        row.doc_id: row.kept for row in document_quality(spark, small_data).collect()
    }
    labels = read_parquet_rows(small_data, "labels")
    assert len(predictions) == len(read_parquet_rows(small_data, "documents"))
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.97 * len(labels)
