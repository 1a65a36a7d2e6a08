"""Time-based lookback windows. Unlike row-based windows, these aren't shifted by gaps or duplicate hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsrisk.functions.numbers import is_finite
from tsrisk.functions.times import MICROS_PER_HOUR, epoch_micros, hours
from tsrisk.operators.features import (
    DELTA_ROWS,
    LONG_MEAN_ROWS,
    MIN_LONG_MEAN_ROWS,
    SHORT_MEAN_ROWS,
)
from tsrisk.operators.history import SITE_KEYS
from tsrisk.operators.series import Series, WindowColumns

TIME_BUCKET_HOURS = 2400

_BAND_DIGITS = 11


def with_lookback_columns(
    df: DataFrame, lookback_hours: int, build_columns: WindowColumns
) -> DataFrame:
    """Add window columns over each location's rows that are a whole number of hours earlier, up to `lookback_hours`.

    Rows must be unique by location and timestamp. The window is ordered by `hour_no`, so range frames are in hours.
    Rows that are whole hours apart share the same offset within the hour. Partitioning by that offset and by time
    bucket bounds the partition size regardless of a site's reporting frequency or history length. Rows at the end of
    each bucket are replicated into the next to cover the lookback.
    """
    indexed_df = df.withColumn("_micros", epoch_micros("ts")).selectExpr(
        "*",
        f"pmod(_micros, {MICROS_PER_HOUR}) AS _offset",
        f"(_micros - _offset) div {MICROS_PER_HOUR} AS hour_no",
    )
    bucket, last_bucket = (
        F.floor((F.col("hour_no") + shift) / TIME_BUCKET_HOURS)
        for shift in (0, lookback_hours)
    )
    replicated_df = indexed_df.withColumn(
        "_stretch", F.explode(F.sequence(bucket, last_bucket))
    )
    window = Window.partitionBy("location", "_offset", "_stretch").orderBy("hour_no")
    windowed_df = replicated_df.withColumns(dict(build_columns(window))).where(
        F.col("_stretch") == bucket
    )
    return windowed_df.drop("_micros", "_offset", "_stretch")


def compute_time_window_features(history: DataFrame) -> DataFrame:
    """Compute 3- and 24-hour rolling means and exact 6- and 24-hour deltas for each location and timestamp.

    Each temperature is replicated to the timestamps where it is used as a lag or leaves a rolling window. Means are
    derived from running sums of entering minus leaving values, so the cost per row is independent of the window's row
    count. Each magnitude band in the data has its own decimal sum, so even an extreme outlier cancels exactly when it
    leaves the window.
    """
    window_sizes = (SHORT_MEAN_ROWS, LONG_MEAN_ROWS)
    lags = sorted({0, *window_sizes, *DELTA_ROWS})
    valid_df = history.where(is_finite("temp_f"))
    bands = sorted(
        band
        for (band,) in valid_df.select(_magnitude_band("temp_f")).distinct().collect()
    )
    exploded_df = valid_df.withColumn("age", F.explode(F.lit(lags)))
    lagged_df = exploded_df.groupBy(
        "location", (F.col("ts") + hours(F.col("age"))).alias("ts")
    ).agg(
        *(
            F.expr(f"min_by(temp_f, row_id) FILTER (WHERE age = {lag}) AS ago_{lag}")
            for lag in lags
        )
    )
    aggregates = {}
    for size in window_sizes:
        aggregates[f"rows_{size}h"] = F.sum, F.expr(
            f"bigint(ago_0 IS NOT NULL) - bigint(ago_{size} IS NOT NULL)"
        )
        for band in bands:
            aggregates[f"sum_{size}h_{band}"] = F.sum, _scale_to_band(
                "ago_0", band
            ) - _scale_to_band(f"ago_{size}", band)
    running_totals = Series.of(lagged_df, SITE_KEYS, ["ts"], sized_by=history).running(
        **aggregates
    )

    def rolling_mean(size: int) -> Column:
        terms = (
            F.expr(
                f"double(sum_{size}h_{band}) / rows_{size}h * 1e{band * _BAND_DIGITS}"
            )
            for band in bands
        )
        return sum(terms, F.lit(0.0))

    return (
        running_totals.where("ago_0 IS NOT NULL")
        .to_frame()
        .select(
            "location",
            "ts",
            F.col("ago_0").alias("temp_f"),
            rolling_mean(SHORT_MEAN_ROWS).alias("temp_rolling_3h"),
            F.when(
                F.col("rows_24h") >= MIN_LONG_MEAN_ROWS, rolling_mean(LONG_MEAN_ROWS)
            ).alias("temp_rolling_24h"),
            "rows_24h",
            *(F.expr(f"ago_0 - ago_{lag} AS temp_delta_{lag}h") for lag in DELTA_ROWS),
        )
    )


def _magnitude_band(column_name: str) -> Column:
    """Return the value's order-of-magnitude band: 0 for any plausible temperature, and at most 28."""
    return F.floor(F.log10(F.greatest(F.abs(column_name), F.lit(1.0))) / _BAND_DIGITS)


def _scale_to_band(column_name: str, band: int) -> Column:
    scaled = F.when(
        _magnitude_band(column_name) == band,
        F.expr(f"{column_name} / 1e{band * _BAND_DIGITS}"),
    )
    return F.coalesce(scaled, F.lit(0.0)).cast("decimal(27, 15)")
