"""Row builders for small test cases with hand-computed expected results. All data is synthetic."""

from tests.helpers import at
from tsrisk.operators.features import FEATURES


def model(location="a", **overrides):
    """Build a model row that predicts 1,000 MW per degree.

    On the default curve, 10°F scores 30, 15°F 60, 17.5°F 70, 20°F 80 and 25°F 90.
    """
    zero_weights = {f"w_{name}": 0.0 for name in FEATURES}
    return {
        "location": location,
        "intercept": 0.0,
        **zero_weights,
        "w_temp_f": 1000.0,
        **overrides,
    }


def site(location="a", region="r", **settings):
    return {"location": location, "region": region, **settings}


def history(*rows):
    """Build rows from (hour, temperature, demand, location) tuples. The last two are optional; ids start at 0."""

    def make_row(row_id, hour, temp_f, demand_mw=1.0, location="a"):
        return {
            "row_id": row_id,
            **site(location),
            "ts": at(hour),
            "temp_f": temp_f,
            "demand_mw": demand_mw,
        }

    return [make_row(row_id, *row) for row_id, row in enumerate(rows)]


def temperature(reading_id, hour, value, location="a", delay=0.0, source="archive"):
    return {
        **_make_reading(reading_id, hour, delay, source),
        "location": location,
        "temp_f": value,
    }


def demand(reading_id, hour, value, region="r", delay=0.0, source="GRID", label=None):
    return {
        **_make_reading(reading_id, hour, delay, source),
        "region": region,
        "demand_mw": value,
        "region_source": label,
    }


def make_alert_requests(*minutes, location="a", first_id=1):
    return [
        {
            "request_id": request_id,
            "location": location,
            "ts": at(minutes=minute),
            "risk_score": 80.0,
        }
        for request_id, minute in enumerate(minutes, first_id)
    ]


def log(name, *lines, location="a", first_id=1):
    return [
        {"line_id": line_id, "location": location, "log_name": name, "line": line}
        for line_id, line in enumerate(lines, first_id)
    ]


def _make_reading(reading_id, hour, delay, source):
    timestamps = {
        "ts": None if hour is None else at(hour),
        "received_at": at((hour or 0) + delay),
    }
    return {"reading_id": reading_id, "source": source, **timestamps}
