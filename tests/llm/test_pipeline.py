"""Tests for the corpus pipeline. All documents and the PII in them are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    read_parquet_rows,
    with_conflicting_columns,
)
from tsrisk.sources.tables import create_local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_applies_each_stage_and_leaves_clean_documents_unchanged(
    spark, medium_data, tmp_path
):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(medium_data, "documents")
    }
    high_quality_texts = [
        texts[row["doc_id"]]
        for row in read_parquet_rows(medium_data, "labels")
        if row["quality"]
    ]
    reversed_texts = [
        " ".join(text.split()[::-1])
        for text in high_quality_texts
        if 1500 < len(text) and not any(map(str.isdigit, text))
    ]
    clean_text, duplicate_text, contaminated_text, pii_text = reversed_texts[::20][:4]
    benchmark_text = read_parquet_rows(medium_data, "benchmark")[0]["text"]
    injected_docs = {
        -1: clean_text,
        -2: "BUY!! NOW!! ### " * 60,
        -3: f"{duplicate_text} more",
        -4: duplicate_text,
        -5: f"{contaminated_text} {benchmark_text}",
        -6: benchmark_text,
        -7: f"{pii_text} ada@example.org",
    }
    rows = [
        (doc_id, text, "en", "src0", len(text))
        for doc_id, text in injected_docs.items()
    ]
    docs = spark.read.parquet(f"{medium_data}/documents.parquet").union(
        create_local_table(spark, rows, DOCUMENTS_SCHEMA)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{medium_data}/{name}.parquet").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    mixed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(str(path)) for path in sorted((tmp_path / "out").iterdir())
    ]
    retained_by_stage = [
        {row.doc_id: row.text for row in df.where("doc_id < 0").collect()}
        for df in stage_dfs[:4]
    ]
    assert [
        sorted(injected_docs.keys() - retained.keys()) for retained in retained_by_stage
    ] == [[-2], [-3, -2], [-6, -3, -2], [-6, -3, -2]]
    assert retained_by_stage[3] == {
        -1: clean_text,
        -4: duplicate_text,
        -5: f"{contaminated_text} […].",
        -7: f"{pii_text} [EMAIL]",
    }
    assert all(
        df.dtypes == docs.dtypes and df.where("n_chars != length(text)").isEmpty()
        for df in stage_dfs[:4]
    )
    assert mixed_df.select(docs.columns).distinct().exceptAll(stage_dfs[3]).isEmpty()
    (english_share,) = mixed_df.selectExpr(
        "sum(IF(lang = 'en', n_chars, 0)) / sum(n_chars)"
    ).first()
    assert english_share == pytest.approx(0.4, abs=0.07)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, small_data, name, stage
):
    regular_rows = [
        tuple(row.values()) for row in read_parquet_rows(small_data, "documents")[:40]
    ]
    edge_case_rows = [
        (i + 1000 if i % 2 else None, text, None, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = with_conflicting_columns(
        create_local_table(spark, (regular_rows + edge_case_rows) * 2, DOCUMENTS_SCHEMA)
    )
    docs = docs.withColumns(
        {
            column: F.lit("mine")
            for column in ("kept", "score", "spans", "given", "_text")
        }
    )
    result_df = stage(spark, docs, small_data)
    rows = result_df.collect()
    assert (
        result_df.dtypes[: None if name != "mixing" else len(docs.columns)]
        == docs.dtypes
    )
    assert {row.kept for row in rows} == {"mine"}
    assert_conflicting_columns_preserved(rows)
    assert (
        stage(
            spark, create_local_table(spark, [], DOCUMENTS_SCHEMA), small_data
        ).collect()
        == []
    )
