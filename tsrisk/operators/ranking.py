"""Select the first or last N rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsrisk.operators.series import Series


def get_first_n_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_column: str
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_column`."""
    return _get_top_n_rows(df, keys, order, n, rank_column, from_end=False)


def get_last_n_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the last `n` rows per key, numbered in reverse order in `recency` (1 is the last row)."""
    return _get_top_n_rows(df, keys, order, n, "recency", from_end=True)


def _get_top_n_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    rank_column: str,
    from_end: bool,
) -> DataFrame:
    # Up to this threshold Spark applies the limit within each task before the shuffle, which mitigates key skew.
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if from_end else F.asc, order)
        )
        return df.withColumn(rank_column, F.row_number().over(window)).where(
            F.col(rank_column) <= n
        )
    numbered = Series.of(df, keys, order).numbered("_position", "_length").to_frame()
    rank = F.expr("_length - _position + 1" if from_end else "_position")
    return numbered.where(rank <= n).select(
        *df.columns, rank.cast("int").alias(rank_column)
    )
