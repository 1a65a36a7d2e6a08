"""Column expressions for parsing, validating, rounding and formatting numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tsrisk.functions.columns import ColumnOrName, as_column

# Means of equal values can differ due to floating-point error. Treat a relative range below this as constant.
FLOAT_TOLERANCE = 1e-10

_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def is_finite(value: ColumnOrName) -> Column:
    """Return true if finite, false for NaN and infinities, and null for null. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: ColumnOrName) -> Column:
    value = as_column(value)
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a double, or return null if invalid. A plain cast would also accept Java literals like `1d` or `0x1p3`."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def round_half_away(value: ColumnOrName, decimals: int) -> Column:
    """Round half away from zero like `F.round`, falling back to its slow decimal arithmetic only near ties."""
    value = as_column(value)
    scaled = value * 10.0**decimals
    nearest = F.rint(scaled)
    rounded = nearest / 10.0**decimals + 0.0  # Adding 0.0 normalizes negative zero.
    return F.when(F.abs(scaled - nearest) < 0.499, rounded).otherwise(
        F.round(value, decimals)
    )


def snap_to_zero(value: ColumnOrName, tolerance: float) -> Column:
    """Replace values whose magnitude is below `tolerance` with zero to remove floating-point noise."""
    value = as_column(value)
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def is_non_constant(value: ColumnOrName) -> Column:
    """Return an aggregate that checks whether a group's values vary by more than the floating-point tolerance."""
    max_value = F.max(value)
    return max_value - F.min(value) > FLOAT_TOLERANCE * F.greatest(
        F.abs(max_value), F.lit(1.0)
    )


def format_decimal(value: ColumnOrName, decimals: int) -> Column:
    """Format to fixed decimal places, e.g. `97.25` as `97.3`. Ties round away from zero, and zero has no sign."""
    value = as_column(value)
    decimal_str = value.try_cast(f"decimal(38, {decimals})").cast("string")
    return F.coalesce(
        decimal_str, F.when(value.isNotNull(), F.format_string(f"%.{decimals}f", value))
    )


def thousands_text(value: ColumnOrName) -> Column:
    """Format as a rounded integer with thousands separators, e.g. `18204.5` as `18,205`."""
    return F.format_number(round_half_away(value, 0), 0)
