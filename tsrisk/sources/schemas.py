"""Declared schemas for the input tables. All timestamps are UTC, stored without a time zone."""

SCHEMAS = {
    "sites": """
        location string, region string, lat double, lon double, temp_mode string, risk_threshold double,
        cooldown_minutes int, poll_seconds int, alert_backends string""",
    "site_models": """
        location string, saved_at timestamp_ntz, intercept double, w_hour double, w_day_of_week double,
        w_month double, w_is_weekend double, w_temp_f double, w_temp_rolling_3h double,
        w_temp_rolling_24h double, w_temp_delta_6h double, w_temp_delta_24h double, w_season double,
        p50 double, p75 double, p90 double, p95 double, demand_min double, demand_max double""",
    "temp_readings": """
        reading_id bigint, location string, ts timestamp_ntz, temp_f double, temp_c double, source string,
        received_at timestamp_ntz""",
    "demand_readings": """
        reading_id bigint, region string, ts timestamp_ntz, demand_mw double, region_source string,
        source string, received_at timestamp_ntz""",
    "site_hours": """
        row_id bigint, location string, region string, ts timestamp_ntz, temp_f double, demand_mw double""",
    "csv_uploads": "file_id bigint, location string, uploaded_at timestamp_ntz, content string",
    "weather_responses": "response_id bigint, location string, fetched_at timestamp_ntz, body string",
    "tile_snapshots": """
        snapshot_id bigint, location string, ts timestamp_ntz, status string,
        result struct<map_data: struct<features: array<struct<properties:
            struct<temperature: double, temp: double, value: double, temperature_celsius: double>>>>>""",
    "grid_responses": "response_id bigint, region string, fetched_at timestamp_ntz, body string",
    "agency_pages": "page_id bigint, region string, page_offset int, fetched_at timestamp_ntz, body string",
    "alert_requests": """
        request_id bigint, location string, region string, ts timestamp_ntz, temp_f double, demand_mw double,
        risk_score double, threshold double, extra string, webhook_up boolean""",
    "log_lines": "line_id bigint, location string, log_name string, line string",
}

# Optional calendar columns that a history table may supply, for example in local time.
OPTIONAL_HISTORY_COLUMNS = "hour int, day_of_week int, month int, is_weekend boolean"

# Table display names used in error messages and readiness reports.
LABELS = {
    "sites": "site settings",
    "site_models": "model artifact",
    "temp_readings": "temperature readings",
    "demand_readings": "demand readings",
    "site_hours": "combined dataset",
    "csv_uploads": "history uploads",
    "weather_responses": "temperature archive answers",
    "tile_snapshots": "heat-map snapshots",
    "grid_responses": "grid operator answers",
    "agency_pages": "agency pages",
    "alert_requests": "alert requests",
    "log_lines": "monitor logs",
}
