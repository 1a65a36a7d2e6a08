"""Parsers for the two temperature providers: an archive that returns hourly arrays, and a tiled heat map."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.functions.columns import evaluate_each_once, evaluate_once
from tsrisk.functions.json_objects import with_json_object
from tsrisk.functions.numbers import (
    finite_or_null,
    is_finite,
    parse_number,
    round_half_away,
)
from tsrisk.functions.times import parse_iso_time
from tsrisk.operators.cleaning import deduplicate_by_arrival
from tsrisk.parallel import repartition_for_parsing

ARCHIVE_BODY_SCHEMA = (
    "hourly: struct<time: array<string>, temperature_2m: array<string>>"
)

# Tile properties that may hold the Celsius value, in priority order, and the statuses of a completed snapshot.
TILE_PROPERTIES = ("temperature", "temp", "value", "temperature_celsius")
FINISHED_STATES = ("completed", "succeeded")


def parse_archive(responses: DataFrame) -> DataFrame:
    """Parse the `hourly` arrays of each response. Responses that are not `readable` keep their raw `body`."""
    is_readable = (
        "answer.hourly.time IS NOT NULL AND answer.hourly.temperature_2m IS NOT NULL"
    )
    return with_json_object(
        repartition_for_parsing(responses), "answer", "body", ARCHIVE_BODY_SCHEMA
    ).selectExpr(
        "response_id",
        "location",
        "answer.hourly",
        f"{is_readable} AS readable",
        f"IF({is_readable}, NULL, body) AS body",
    )


def parse_archive_pairs(parsed_responses: DataFrame) -> DataFrame:
    """Explode responses into valid timestamp-temperature pairs, each with its `position` in the response."""
    pairs = parsed_responses.selectExpr(
        "response_id",
        "location",
        "posexplode(arrays_zip(hourly.time, hourly.temperature_2m)) AS (position, pair)",
    )
    parsed_columns = evaluate_each_once(
        ts=parse_iso_time(F.col("pair.time")),
        value=parse_number(F.col("pair.temperature_2m")),
    )
    parsed_df = pairs.select("response_id", "location", "position", parsed_columns)
    return parsed_df.where(F.col("ts").isNotNull() & is_finite("value"))


def get_archive_temperatures(pairs: DataFrame) -> DataFrame:
    """Return the first temperature per location and timestamp, with its source `response_id`."""
    deduplicated = deduplicate_by_arrival(
        pairs, ["location", "ts"], ["response_id", "position"]
    )
    fahrenheit = F.col("value")
    return deduplicated.select(
        "location",
        "ts",
        "response_id",
        *_build_temperature_columns(fahrenheit, (fahrenheit - 32) * 5 / 9),
    )


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's count of valid `tiles`, their mean temperature and any rejection reason (`problem`)."""

    def get_tile_temperature(tile: Column) -> Column:
        return F.coalesce(
            *(finite_or_null(tile["properties"][name]) for name in TILE_PROPERTIES)
        )

    # Sorting makes the floating-point sum independent of the order of the tiles.
    temperatures = F.sort_array(
        F.array_compact(F.transform("result.map_data.features", get_tile_temperature))
    )
    rejection_reason = (
        F.when(F.col("status").isNull(), "no status")
        .when(
            ~F.lower("status").isin(*FINISHED_STATES),
            F.concat(F.lit("status is "), "status"),
        )
        .when(F.col("values").isNull(), "no tile list")
        .when(F.size("values") == 0, "no tile has a temperature")
    )
    return (
        repartition_for_parsing(snapshots)
        .withColumn("values", evaluate_once(temperatures))
        .select(
            "snapshot_id",
            "location",
            "ts",
            F.size("values").alias("tiles"),
            F.expr(
                "try_divide(aggregate(values, 0D, (total, value) -> total + value), size(values)) AS celsius"
            ),
            rejection_reason.alias("problem"),
        )
    )


def get_snapshot_temperatures(snapshots: DataFrame) -> DataFrame:
    """Return the temperature from the first valid snapshot per location and hour."""
    deduplicated = deduplicate_by_arrival(
        snapshots.where("problem IS NULL"), ["location", "ts"], ["snapshot_id"]
    )
    celsius = F.col("celsius")
    return deduplicated.select(
        "location",
        "ts",
        "snapshot_id",
        "tiles",
        *_build_temperature_columns(celsius * 9 / 5 + 32, celsius),
    )


def _build_temperature_columns(fahrenheit: Column, celsius: Column) -> list[Column]:
    return [
        round_half_away(fahrenheit, 2).alias("temp_f"),
        round_half_away(celsius, 2).alias("temp_c"),
    ]
