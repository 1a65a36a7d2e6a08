"""Strict parsing of JSON text against a declared schema."""

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsrisk.functions.columns import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated on each run so that input text cannot spoof the sentinel.
_END_SENTINEL = secrets.token_hex(16)


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, fields_ddl: str
) -> DataFrame:
    """Parse `json_col` into the struct `output_col`, which is null unless the entire string is one valid JSON object.

    `from_json` alone ignores trailing content and returns partial results for truncated input. The string is
    therefore parsed as the first element of an array, and is valid only if the parser reaches the sentinel after it.
    A field that doesn't match its type in `fields_ddl` becomes null without invalidating the object.
    """
    wrapped_json = F.concat(
        F.lit("["), json_col, F.lit(f',{{"_end":"{_END_SENTINEL}"}}]')
    )
    parsed = F.from_json(
        wrapped_json, f"array<struct<{fields_ddl}, _end: string>>", _STRICT_JSON_OPTIONS
    )
    validated = F.expr(
        f"IF(size({output_col}) = 2 AND get({output_col}, 1)._end = '{_END_SENTINEL}', get({output_col}, 0), NULL)"
    )
    return df.withColumn(output_col, evaluate_once(parsed)).withColumn(
        output_col, validated
    )
