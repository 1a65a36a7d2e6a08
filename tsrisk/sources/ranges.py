"""Parse date and time job parameters and filter tables by date range."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.errors import InvalidSettingError

DEFAULT_RANGE_DAYS = 30


@dataclass(frozen=True)
class DateRange:
    """An inclusive range from 00:00:00 on `first` through 23:59:59 on `last`."""

    first: date
    last: date

    @classmethod
    def parse(cls, start: str | None, end: str | None, run_date: str) -> Self:
        """Parse a date range. `end` defaults to the run date and `start` to 30 days before the end."""
        end_date = _parse_date(run_date if end is None else end)
        start_date = (
            end_date - timedelta(days=DEFAULT_RANGE_DAYS)
            if start is None
            else _parse_date(start)
        )
        if start_date > end_date:
            raise InvalidSettingError(
                f"The range starts on {start_date}, after its end on {end_date}."
            )
        return cls(start_date, end_date)

    def days(self) -> list[str]:
        return [
            f"{self.first + timedelta(days=offset)}"
            for offset in range((self.last - self.first).days + 1)
        ]

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `ts` is in the range, pruning partitions if the table is partitioned by `day`."""
        if "day" in df.columns:
            df = df.where(F.col("day").between(self.first, self.last))
        return df.where(
            F.col("ts").between(
                parse_utc_timestamp(f"{self.first}"),
                parse_utc_timestamp(f"{self.last} 23:59:59"),
            )
        )


def parse_utc_timestamp(text: str) -> Column:
    """Parse an ISO timestamp into a UTC literal. Timestamps without a time zone are assumed to be UTC."""
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        raise InvalidSettingError(
            f"{text!r} is not a time of the form YYYY-MM-DD HH:MM:SS."
        ) from None
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def _parse_date(text: str) -> date:
    try:
        parsed_date = date.fromisoformat(text)
    except ValueError:
        parsed_date = None
    if parsed_date is None or parsed_date.isoformat() != text:
        raise InvalidSettingError(f"{text!r} is not a date of the form YYYY-MM-DD.")
    return parsed_date
