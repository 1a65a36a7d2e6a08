"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, PII redaction, mixing.

Each stage takes a Spark session, the previous stage's output, and the data directory with the auxiliary tables. All
but the last preserve the input schema. A stage that modifies `text` also updates `n_chars`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.functions.columns import unique_column_name
from tsrisk.llm.decontamination import decontaminate
from tsrisk.llm.jaccard_join import drop_near_duplicates
from tsrisk.llm.mixing import compute_mixing_rates, resample
from tsrisk.llm.pii import default_pii_model, redact_personal_data
from tsrisk.llm.quality_classifier import (
    classify_by_site,
    fit_quality_model,
    with_text_log_odds,
)
from tsrisk.llm.queries import LANGUAGE_WEIGHTS
from tsrisk.llm.tables import read_corpus_table, read_documents
from tsrisk.storage import resolve_output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`. Also drops texts with no words."""
    model = fit_quality_model(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    scored_df = with_text_log_odds(_pack_rows(docs, "text", "source", "lang"), model)
    return (
        classify_by_site(scored_df, model, host=F.col("source"), path=F.col("lang"))
        .where("kept")
        .select("given.*")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that are mostly contaminated. Null texts stay null."""
    decontaminated_df = decontaminate(
        _pack_rows(docs, "text"), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _replace_text(docs, decontaminated_df.where("kept"), "clean_text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. No documents are dropped, and null texts stay null."""
    return _replace_text(
        docs,
        redact_personal_data(_pack_rows(docs, "text"), default_pii_model()),
        "redacted_text",
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target language weights; adds `copy`, `domain` and `rate`."""
    return resample(
        docs,
        compute_mixing_rates(
            docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("pii", mask_personal_data),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each writes a new table in `out_dir`, which the next one reads."""
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{output_root}/{stage_number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _pack_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` and pack the full row into a `given` struct so operator outputs cannot overwrite it."""
    return docs.select(*input_cols, F.struct("*").alias("given"))


def _replace_text(
    docs: DataFrame, results_df: DataFrame, new_text_col: str
) -> DataFrame:
    tmp_col = unique_column_name(docs, "text")
    n_chars = F.when(F.col(tmp_col) != F.col("text"), F.length(tmp_col)).otherwise(
        F.col("n_chars")
    )
    unpacked_df = results_df.select("given.*", F.col(new_text_col).alias(tmp_col))
    return unpacked_df.withColumns({"text": F.col(tmp_col), "n_chars": n_chars}).drop(
        tmp_col
    )
