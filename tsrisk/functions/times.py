"""Column expressions for UTC timestamps stored as `TIMESTAMP_NTZ`.

`date_trunc`, `date_format` and `timestampdiff` convert these values through the session time zone, which shifts
timestamps that fall in a DST transition. The expressions here are independent of the session time zone.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tsrisk.functions.columns import ColumnOrName, as_column

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"
_ISO_TIME_PATTERN = (
    rf"^({DATE_PATTERN}T\d\d:\d\d(?::\d\d)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)

_CALENDAR_EXTRACTORS: dict[str, Callable[[ColumnOrName], Column]] = {
    "hour": F.hour,
    "day_of_week": F.weekday,
    "month": F.month,
    "is_weekend": lambda ts: F.weekday(ts) >= 5,
    "week_of_year": F.weekofyear,
    "day_of_year": F.dayofyear,
    "season": lambda ts: month_to_season(F.month(ts)),
}


def calendar(ts: ColumnOrName, *names: str) -> dict[str, Column]:
    """Extract the named calendar features, or all of them by default. Monday is day 0 and weeks are ISO weeks."""
    return {
        name: _CALENDAR_EXTRACTORS[name](ts) for name in names or _CALENDAR_EXTRACTORS
    }


def month_to_season(month: Column) -> Column:
    """Map a month to a season index, from 0 (December to February) to 3 (September to November)."""
    return (month % 12 / 3).cast("int")


def hours(count: Column | int) -> Column:
    return F.expr("INTERVAL 1 HOUR") * count


def minutes_interval(count: Column | int) -> Column:
    return F.expr("INTERVAL 1 MINUTE") * count


def floor_hour(ts: ColumnOrName) -> Column:
    ts = as_column(ts)
    return ts.cast("date").cast("timestamp_ntz") + hours(F.hour(ts))


def epoch_micros(ts: ColumnOrName) -> Column:
    return F.call_function("div", as_column(ts) - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * as_column(micros)


def minute_text(ts: ColumnOrName) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM`."""
    return as_column(ts).cast("string").substr(1, 16)


def format_clock_time(ts: ColumnOrName) -> Column:
    """Format a timestamp as `HH:MM`."""
    return as_column(ts).cast("string").substr(12, 5)


def parse_time(text: Column, pattern: str) -> Column:
    """Parse the pattern's first capture group as a timestamp. Return null if there is no match or it is invalid."""
    return F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM`, with optional seconds and an optional `Z` or `±HH:MM`, into a UTC timestamp."""
    sign_char = text.substr(-6, 1)
    sign = F.when(sign_char == "+", 1).when(sign_char == "-", -1)
    offset_minutes = sign * (
        text.substr(-5, 2).try_cast("int") * 60 + text.substr(-2, 2).try_cast("int")
    )
    return parse_time(text, _ISO_TIME_PATTERN) - minutes_interval(
        F.coalesce(offset_minutes, F.lit(0))
    )


def local_to_utc(local_ts: Column, time_zone: str) -> Column:
    """Convert local time to UTC. Return null in a DST gap, and the earlier instant for an ambiguous time."""
    utc_ts = F.convert_timezone(F.lit(time_zone), F.lit("UTC"), local_ts)
    return F.when(
        F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_ts) == local_ts, utc_ts
    )
