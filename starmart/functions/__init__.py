"""Column expressions used across the warehouse: flags, bands, calendar and time parts."""

from starmart.functions.bands import (
    delay_category,
    line_category,
    performance_score,
    season,
    severity_category,
    temperature_band,
    time_of_day,
    trip_status,
    weather_condition,
)
from starmart.functions.flags import text_flag
from starmart.functions.timeparts import (
    date_key,
    epoch_seconds,
    hour_bucket,
    month_key,
    parse_iso_minute,
    parse_timestamp,
    process_hours,
    valid_integer_text,
)

__all__ = [
    "date_key",
    "delay_category",
    "epoch_seconds",
    "hour_bucket",
    "line_category",
    "month_key",
    "parse_iso_minute",
    "parse_timestamp",
    "performance_score",
    "process_hours",
    "season",
    "severity_category",
    "temperature_band",
    "text_flag",
    "time_of_day",
    "trip_status",
    "valid_integer_text",
    "weather_condition",
]
