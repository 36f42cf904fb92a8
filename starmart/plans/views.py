"""Named SQL views over the stored star schema, for users who query with SQL alone."""

from __future__ import annotations

from starmart.plans.fact import FACT_TABLE
from starmart.plans.trips import PREPARED_COLUMNS
from starmart.plans.warehouse import Warehouse

PREPARED_VIEW = "prepared_trips"
TRIP_VIEW = "trip_details"

#: One readable row per trip of the fact.
TRIP_DETAILS = """
SELECT f.trip_id, f.scheduled_departure,
       d.full_date, d.month_name, d.quarter, d.season, d.is_weekend, d.holiday_name,
       l.line_id, l.line_name, l.line_category,
       s.station_id AS start_station_id, s.station_name AS start_station_name, s.location_category AS start_location,
       e.station_id AS end_station_id, e.station_name AS end_station_name, e.location_category AS end_location,
       w.weather_condition, w.temp_category,
       f.time_of_day, f.is_peak_hour, f.is_delayed, f.is_cancelled, f.delay_minutes, f.delay_category, f.performance_score
FROM {fact_trip} f
LEFT JOIN {dim_date} d ON d.date_key = f.date_key
LEFT JOIN {dim_line} l ON l.line_key = f.line_key
LEFT JOIN {dim_station} s ON s.station_key = f.start_station_key
LEFT JOIN {dim_station} e ON e.station_key = f.end_station_key
LEFT JOIN {dim_weather} w ON w.weather_key = f.weather_key
"""


def publish_views(wh: Warehouse, prefix: str = "") -> list[str]:
    """Create or replace the views of prepared trips and of trips with their dimensions; returns their names.

    They are catalog views over the stored files, so other sessions of the same catalog see them too.  Publish them
    again after a load: a dimension's next state is a new folder.
    """
    store = wh.store
    tables = {name: f"parquet.`{store.path(name)}`" for name in ("dim_date", "dim_line", "dim_station", "dim_weather")}
    tables[FACT_TABLE] = f"parquet.`{store.folder(FACT_TABLE)}`"
    prepared = f"SELECT {', '.join(PREPARED_COLUMNS)} FROM parquet.`{store.path('_trips_resolved')}`"
    for name, query in ((PREPARED_VIEW, prepared), (TRIP_VIEW, TRIP_DETAILS.format(**tables))):
        store.spark.sql(f"CREATE OR REPLACE VIEW {prefix}{name} AS {query}")
    return [prefix + PREPARED_VIEW, prefix + TRIP_VIEW]
