"""Site settings, their defaults and validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tsrisk.errors import InvalidSettingError

DEFAULT_THRESHOLD = 70.0
DEFAULT_COOLDOWN_MINUTES = 60
DEFAULT_POLL_SECONDS = 300

DEFAULTS = {
    "temp_mode": "archive",
    "risk_threshold": DEFAULT_THRESHOLD,
    "cooldown_minutes": DEFAULT_COOLDOWN_MINUTES,
    "alert_backends": "log",
}


def get_site_setting(name: str) -> Column:
    """Return a column of `sites`, falling back to the default if it is null or the site is unknown."""
    return F.coalesce(name, F.lit(DEFAULTS[name]))


def get_site_threshold(override: float | None = None) -> Column:
    return (
        get_site_setting("risk_threshold")
        if override is None
        else F.lit(validate_threshold(override))
    )


def find_sites_with_invalid_threshold(
    sites: DataFrame, override: float | None = None
) -> DataFrame:
    return sites.where(~get_site_threshold(override).between(0, 100)).select(
        "location", "risk_threshold"
    )


def validate_threshold(threshold: float) -> float:
    if not 0 <= threshold <= 100:
        raise InvalidSettingError(
            f"The risk threshold must be between 0 and 100, not {threshold}."
        )
    return float(threshold)


def validate_count(count: int, label: str) -> int:
    if count < 1:
        raise InvalidSettingError(
            f"The number of {label} must be at least 1, not {count}."
        )
    return count
