"""Helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so it is evaluated only once per row. Use it as a top-level expression, one per `select`.

    Spark inlines a column's expression into every filter that references it, but not through a generator.
    Wrapping the expression in one avoids recomputing an expensive parse or prediction.
    """
    return F.explode(F.array(expr))


def evaluate_each_once(**exprs: Column) -> Column:
    """Evaluate several named expressions once per row, with the same guarantee as `evaluate_once`."""
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in exprs.items())))
    )
