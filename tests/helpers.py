"""Helpers for building small test tables and comparing results."""

import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tsrisk.sources.schemas import SCHEMAS
from tsrisk.sql_equivalents import build_equivalent_sql

START = datetime(2025, 8, 11)


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the tables in sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Columns missing from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_text_lines(directory: Path) -> list[str]:
    part_files = sorted(Path(directory).rglob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def documents(directory: Path) -> list[dict]:
    return [json.loads(line) for line in read_text_lines(directory)]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    df = df.select(*columns) if columns else df
    return [tuple(row) for row in df.orderBy(df.columns).collect()]


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def expected(job: str, data_dir: str) -> pa.Table:
    return run_sql(build_equivalent_sql(job), data_dir)


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    reference: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, reference = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, reference)
    )
    assert actual.column_names == reference.column_names
    assert (
        actual.num_rows == reference.num_rows
    ), f"{actual.num_rows} rows instead of {reference.num_rows}"
    sort_cols = [
        field.name
        for field in reference.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    actual, reference = (
        table.sort_by([(name, "ascending") for name in sort_cols])
        for table in (actual, reference)
    )
    for name in reference.column_names:
        _assert_column_equal(name, actual[name], reference[name], tolerance)


def _assert_column_equal(
    name: str, actual: pa.ChunkedArray, reference: pa.ChunkedArray, tolerance: float
) -> None:
    if pa.types.is_list(reference.type):
        _assert_column_equal(
            name,
            pc.list_value_length(actual),
            pc.list_value_length(reference),
            tolerance,
        )
        actual, reference = pc.list_flatten(actual), pc.list_flatten(reference)
    assert (
        actual.type == reference.type
    ), f"{name} is {actual.type} instead of {reference.type}"
    if reference.type == pa.float64():
        assert actual.is_null().equals(
            reference.is_null()
        ), f"{name} is null in other rows"
        np.testing.assert_allclose(
            actual.to_numpy(), reference.to_numpy(), tolerance, tolerance, err_msg=name
        )
    elif not actual.equals(reference):
        mismatches = [
            pair
            for pair in zip(actual.to_pylist(), reference.to_pylist())
            if pair[0] != pair[1]
        ]
        raise AssertionError(
            f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
        )
