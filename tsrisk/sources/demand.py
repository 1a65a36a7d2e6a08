"""Parsers for the two demand providers: the grid operator, which uses hour-ending times, and the statistics agency.

Both sources are parsed into *responses* (one row per body) and then exploded into *entries* (one row per array
element) with a common schema, so downstream processing is provider-agnostic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tsrisk.functions.columns import evaluate_each_once, evaluate_once
from tsrisk.functions.json_objects import with_json_object
from tsrisk.functions.numbers import finite_or_null, parse_number
from tsrisk.functions.times import DATE_PATTERN, hours, local_to_utc, parse_time
from tsrisk.operators.cleaning import deduplicate_by_arrival
from tsrisk.parallel import repartition_for_parsing

GRID = "GRID"
AGENCY = "AGENCY"
TOTAL_FALLBACK = "TOTAL_fallback"

# Body schemas are templates that wrap an entry schema. Grid entries are maps because the zone name is a JSON key.
GRID_BODY_SCHEMA = "data: array<{entry}>"
GRID_ENTRY_SCHEMA = "map<string, string>"
AGENCY_BODY_SCHEMA = "response: struct<data: array<{entry}>>"
AGENCY_ENTRY_SCHEMA = "struct<period: string, value: string>"

# Response-level columns: whether the body is a JSON object, whether it has a data array, and its raw text if not.
RESPONSE_COLUMNS = ("readable", "has_list", "body")


def parse_grid(responses: DataFrame) -> DataFrame:
    return _parse_responses(
        responses, "response_id", GRID_BODY_SCHEMA, GRID_ENTRY_SCHEMA, "data"
    )


def parse_agency(pages: DataFrame) -> DataFrame:
    return _parse_responses(
        pages, "page_id", AGENCY_BODY_SCHEMA, AGENCY_ENTRY_SCHEMA, "response.data"
    )


def grid_entries(
    answers: DataFrame, time_zone: str | None = None, keep_empty: bool = False
) -> DataFrame:
    """Explode parsed grid responses into entries. `ts` and `demand_mw` are null where missing or invalid.

    An entry with no value for its zone falls back to the system total. By default the operating day is treated as UTC
    and hour 24 maps to the next midnight, matching the stored histories. With a `time_zone`, `local_ts` is the start
    of each hour in local time and `ts` is the corresponding UTC timestamp.

    With `keep_empty`, a response with no elements yields one unusable row, and all rows include `RESPONSE_COLUMNS`.
    """
    entry = F.col("entry")
    zone_value = entry[F.col("region")]
    entries = _explode_entries(answers, "response_id", keep_empty).select(
        *(RESPONSE_COLUMNS if keep_empty else ()),
        "region",
        "arrival",
        "position",
        F.when(zone_value.isNull(), TOTAL_FALLBACK)
        .otherwise(F.col("region"))
        .alias("region_source"),
        evaluate_each_once(
            day=parse_time(entry["OprDt"], rf"^\s*({DATE_PATTERN})\s*$"),
            ending=F.substring_index(entry["HourEnding"], ":", 1).try_cast("int"),
            value=parse_number(F.coalesce(zone_value, entry["TOTAL"])),
        ),
    )
    day, hour_ending = F.col("day"), F.col("ending")
    hour_start = F.when(hour_ending.between(1, 24), day + hours(hour_ending - 1))
    if time_zone:
        timestamp_columns = {
            "ts": evaluate_once(local_to_utc(hour_start, time_zone)),
            "local_ts": hour_start,
        }
    else:
        timestamp_columns = {
            "ts": F.when(hour_ending == 24, day + hours(24)).otherwise(hour_start)
        }
    return entries.withColumns(
        {**timestamp_columns, "demand_mw": finite_or_null("value")}
    ).drop("day", "ending", "value")


def agency_entries(answers: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode parsed agency responses into entries. See `grid_entries` for null handling and `keep_empty`."""
    entries = _explode_entries(answers, "page_id", keep_empty).select(
        *(RESPONSE_COLUMNS if keep_empty else ()),
        "region",
        "arrival",
        "position",
        F.lit(AGENCY).alias("region_source"),
        evaluate_each_once(
            ts=parse_time(F.col("entry.period"), rf"^({DATE_PATTERN}T\d\d)\z"),
            demand_mw=parse_number(F.col("entry.value")),
        ),
    )
    return entries.withColumn("demand_mw", finite_or_null("demand_mw"))


def filter_usable_entries(entries: DataFrame) -> DataFrame:
    """Keep entries with a non-null timestamp and demand, including zero or negative demand."""
    return entries.where("ts IS NOT NULL AND demand_mw IS NOT NULL")


def clean_provider_demand(entries: DataFrame) -> DataFrame:
    """Keep the first usable entry per region and timestamp, then drop rows with non-positive demand."""
    deduplicated = deduplicate_by_arrival(
        filter_usable_entries(entries), ["region", "ts"], ["arrival", "position"]
    )
    return deduplicated.drop("arrival", "position").where("demand_mw > 0")


def _parse_responses(
    responses: DataFrame, id_column: str, body: str, entry: str, array_field: str
) -> DataFrame:
    """Parse responses, marking JSON objects as `readable`. Those without an `elements` array keep their raw `body`."""
    # A single non-object element nulls the whole array. Fall back to per-element parsing only in that case.
    raw_elements = (
        f"from_json(body, 'struct<{body.format(entry='string')}>').{array_field}"
    )
    fallback_expr = f"IF(answer IS NULL, NULL, transform({raw_elements}, text -> from_json(text, '{entry}')))"
    return with_json_object(
        repartition_for_parsing(responses), "answer", "body", body.format(entry=entry)
    ).selectExpr(
        id_column,
        "region",
        f"coalesce(answer.{array_field}, {fallback_expr}) AS elements",
        "answer IS NOT NULL AS readable",
        f"IF(answer.{array_field} IS NULL, body, NULL) AS body",
    )


def _explode_entries(answers: DataFrame, id_column: str, keep_empty: bool) -> DataFrame:
    responses = answers.withColumns(
        {
            "has_list": F.isnotnull("elements"),
            "body": F.expr("IF(elements IS NULL, body, NULL)"),
        }
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    arrival = F.col(id_column).alias("arrival")
    return responses.select(
        "region",
        arrival,
        *RESPONSE_COLUMNS,
        explode("elements").alias("position", "entry"),
    )
