"""Build the ten model features and the chronological train/test split.

Lookback windows are row-based. See `operators.clock` for the time-based variants.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tsrisk.functions.numbers import is_non_constant, snap_to_zero
from tsrisk.functions.times import calendar, month_to_season
from tsrisk.operators.history import TIME_ORDER, build_site_series
from tsrisk.operators.series import Series, with_global_row_number
from tsrisk.sources.tables import require_columns

# Feature columns, in the same order as the model weights.
FEATURES = (
    "hour",
    "day_of_week",
    "month",
    "is_weekend",
    "temp_f",
    "temp_rolling_3h",
    "temp_rolling_24h",
    "temp_delta_6h",
    "temp_delta_24h",
    "season",
)
TARGET = "demand_mw"

SHORT_MEAN_ROWS = 3
LONG_MEAN_ROWS = 24
MIN_LONG_MEAN_ROWS = 6
DELTA_ROWS = (6, 24)
WARM_UP_ROWS = 24
MIN_FEATURE_ROWS = 100
TRAINING_PERCENT = 80

# Raw feed rows aren't necessarily hourly, so their trend column names omit the hour suffix.
READING_TREND_NAMES = {
    "temp_rolling_3h": "rolling_3",
    "temp_rolling_24h": "rolling_24",
    "temp_delta_6h": "delta_6",
    "temp_delta_24h": "delta_24",
}

_CALENDAR_FEATURES = ("hour", "day_of_week", "month")


def with_calendar_features(rows: DataFrame) -> DataFrame:
    """Add the calendar features, preserving those already in the input, such as a local `hour`."""
    missing_columns = [name for name in _CALENDAR_FEATURES if name not in rows.columns]
    if missing_columns:
        rows = rows.withColumns(calendar("ts", *missing_columns))
    is_weekend = (
        F.col("is_weekend")
        if "is_weekend" in rows.columns
        else F.col("day_of_week") >= 5
    )
    return rows.withColumns(
        {
            "is_weekend": is_weekend.cast("int"),
            "season": month_to_season(F.col("month")),
        }
    )


def with_trends(series: Series) -> Series:
    """Add the rolling means and deltas of `temp_f`. They are null until the series has enough history."""

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        temperature = F.col("temp_f")
        row_number = F.row_number().over(window)

        def rolling_mean(rows: int) -> Column:
            return F.sum(temperature).over(window.rowsBetween(1 - rows, 0)) / F.least(
                row_number, F.lit(rows)
            )

        return {
            "temp_rolling_3h": rolling_mean(SHORT_MEAN_ROWS),
            "temp_rolling_24h": F.when(
                row_number >= MIN_LONG_MEAN_ROWS, rolling_mean(LONG_MEAN_ROWS)
            ),
            **{
                f"temp_delta_{lag}h": temperature - F.lag(temperature, lag).over(window)
                for lag in DELTA_ROWS
            },
        }

    return series.look_back(WARM_UP_ROWS, build_trend_columns)


def get_default_trends() -> dict[str, Column]:
    """Return default trend features for rows without history, assuming a constant temperature."""
    temperature = F.col("temp_f")
    zero_delta = F.lit(0.0)
    return {
        "temp_rolling_3h": temperature,
        "temp_rolling_24h": temperature,
        "temp_delta_6h": zero_delta,
        "temp_delta_24h": zero_delta,
    }


def with_default_trends(rows: DataFrame) -> DataFrame:
    """Fill missing or null trend features with the values from `get_default_trends`."""
    return rows.withColumns(
        {
            name: F.coalesce(name, default) if name in rows.columns else default
            for name, default in get_default_trends().items()
        }
    )


def with_serving_features(rows: DataFrame) -> DataFrame:
    """Add whichever of the ten features are missing. The input needs at least `ts` and `temp_f`."""
    return with_default_trends(with_calendar_features(rows))


def build_feature_series(history: DataFrame, keep_warm_up: bool = False) -> Series:
    """Apply `with_features` to each site's valid history rows."""
    require_columns(history, ["row_id", "location", "ts", "temp_f", TARGET], "history")
    existing_columns = [
        name for name in (*_CALENDAR_FEATURES, "is_weekend") if name in history.columns
    ]
    return with_features(build_site_series(history, *existing_columns), keep_warm_up)


def with_features(series: Series, keep_warm_up: bool) -> Series:
    """Add all ten features.

    The first 24 rows of each series have incomplete features. They are dropped, or flagged as `warm_up` if
    `keep_warm_up` is set.
    """
    features = with_trends(series).transform(with_calendar_features)
    is_warm_up = F.isnull("temp_delta_24h")
    return (
        features.with_columns(warm_up=is_warm_up)
        if keep_warm_up
        else features.where(~is_warm_up)
    )


def split_per_site(features: Series) -> Series:
    """Add `position`, `row_count` and a chronological `split` per site, dropping sites with too few rows to train."""
    numbered = features.numbered("position", "row_count")
    return numbered.where(F.col("row_count") >= MIN_FEATURE_ROWS).with_columns(
        split=_build_split_column()
    )


def split_pooled(history: DataFrame, *columns: str) -> DataFrame:
    """Split all sites' feature rows into train and test sets using a global time order.

    The result includes the given columns, `position`, `row_count` and `split`.
    """
    df = (
        build_feature_series(history)
        .to_frame()
        .select("row_id", "location", "ts", *columns)
    )
    return with_global_row_number(
        df, TIME_ORDER, "position", "row_count", sized_by=history
    ).withColumn("split", _build_split_column())


def standardise_features(split_series: Series) -> DataFrame:
    """Add a `features` array of the ten features, standardised using each series' training set statistics."""
    train_stats = split_series.where("split = 'train'").aggregate(
        F.array(*map(F.avg, FEATURES)).alias("means"),
        F.array(
            *(
                F.when(is_non_constant(name), F.stddev_pop(name)).otherwise(1.0)
                for name in FEATURES
            )
        ).alias("scales"),
    )
    z_scores = (
        F.expr(f"({name} - means[{index}]) / scales[{index}]")
        for index, name in enumerate(FEATURES)
    )
    feature_vector = F.array(*(snap_to_zero(z_score, 1e-9) for z_score in z_scores))
    return (
        split_series.join(train_stats)
        .to_frame()
        .withColumn("features", feature_vector)
        .drop("means", "scales")
    )


def _build_split_column() -> Column:
    return F.expr(
        f"IF(position <= row_count * {TRAINING_PERCENT} div 100, 'train', 'test')"
    )
