"""Small synthetic corpora, plus the edge-case rows and conflicting columns that every operator must handle."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tsrisk.sources.tables import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "one",
    "ÉÉ ß\u00a0x 😀 İ",
    "a\x00b\x1fc",
    "x" * 20_000,
    "ha " * 5_000,
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "_fields",
    "_possible",
    "_block",
    "_site",
    "_document",
    "count",
    "size",
    "word",
    "node",
    "a.b c",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(
    seed: object, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def fold(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_table(spark, rows, "doc_id long, text string").repartition(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
