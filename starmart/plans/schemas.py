"""Declared schemas of the stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_AUDIT = (("insert_date", _TS), ("modified_date", _TS))

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _schema(
        ("date_key", _I), ("full_date", T.DateType()), ("day_of_week", _S), ("day_number", _I), ("month_number", _I),
        ("month_name", _S), ("quarter", _S), ("year", _I), ("season", _S), ("is_weekend", _B),
        ("is_public_holiday", _B), ("holiday_name", _S), *_AUDIT,
    ),
    "dim_line": _schema(
        ("line_key", _L), ("line_id", _S), ("line_name", _S), ("is_ring_line", _B), ("delay_propensity", _D),
        ("line_category", _S), *_AUDIT,
    ),
    "dim_station": _schema(
        ("station_key", _L), ("station_id", _S), ("station_name", _S), ("is_major_hub", _B),
        ("location_category", _S), ("effective_start_date", _TS), ("effective_end_date", _TS), ("is_current", _B),
        *_AUDIT,
    ),
    "dim_weather": _schema(
        ("weather_key", _L), ("ts", _TS), ("temperature_c", _D), ("precipitation_mm", _D), ("wind_speed_kmh", _D),
        ("weather_condition", _S), ("temp_category", _S), ("data_source", _S), *_AUDIT,
    ),
    "dim_incident": _schema(
        ("incident_key", _L), ("incident_id", _S), ("incident_type", _S), ("delay_impact_factor", _D),
        ("line_key", _L), ("incident_date", T.DateType()), ("incident_hour", _I), ("severity_category", _S), *_AUDIT,
    ),
}

#: The trip fact with its partition column.
FACT_SCHEMA = _schema(
    ("trip_key", _L), ("trip_id", _L), ("line_key", _L), ("start_station_key", _L), ("end_station_key", _L),
    ("date_key", _I), ("weather_key", _L), ("incident_key", _L), ("scheduled_departure", _TS), ("delay_minutes", _I),
    ("is_delayed", _B), ("is_cancelled", _B), ("is_peak_hour", _B), ("delay_category", _S), ("time_of_day", _S),
    ("trip_duration_cat", _S), ("performance_score", _I), ("accm_txn_create_time", _TS),
    ("accm_txn_complete_time", _TS), ("txn_process_time_hours", _I), *_AUDIT, ("departure_month", _I),
)

_PREPARED = (
    ("trip_id", _L), ("line_id", _S), ("start_station_id", _S), ("end_station_id", _S), ("scheduled_departure", _TS),
    ("date_key", _I), ("departure_hour", _TS), ("delay_minutes", _I), ("is_delayed", _B), ("is_cancelled", _B),
    ("is_peak_hour", _B), ("delay_category", _S), ("time_of_day", _S), ("performance_score", _I),
)

#: Prepared trips that lack a required key, with the reasons.
QUARANTINE_SCHEMA = _schema(*_PREPARED, ("reason", _S), ("quarantined_at", _TS))

#: Greatest number of characters of text columns.
MAX_LENGTHS = {
    "line_id": 10,
    "line_name": 20,
    "station_id": 10,
    "station_name": 100,
    "location_category": 30,
    "weather_condition": 30,
    "incident_id": 20,
    "incident_type": 50,
}
