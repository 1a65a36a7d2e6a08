"""Helpers for adding columns to a DataFrame while preserving its other columns."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.functions.columns import unique_column_name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the struct's fields into top-level columns, overwriting any column of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
