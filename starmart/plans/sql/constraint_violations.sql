, fact_before_quarantine AS (
  SELECT t.*,
         CASE WHEN t.line_id IN (SELECT line_id FROM dim_line) THEN 1 END AS line_key,
         CASE WHEN t.start_station_id IN (SELECT station_id FROM dim_station WHERE is_current) THEN 1 END AS start_station_key,
         CASE WHEN t.end_station_id IN (SELECT station_id FROM dim_station WHERE is_current) THEN 1 END AS end_station_key
  FROM trips_prepared t
)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'dim_date' AS table_name, 'date_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date_key IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'full_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE full_date IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'day_of_week' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE day_of_week IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'day_number' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE day_number IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'month_number' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE month_number IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'month_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE month_name IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'quarter' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE quarter IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'year' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE year IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'season' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE season IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'is_weekend' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_weekend IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_date' AS table_name, 'is_public_holiday' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_public_holiday IS NULL) AS violations FROM dim_date
UNION ALL SELECT 'dim_line' AS table_name, 'line_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE line_id IS NULL) AS violations FROM dim_line
UNION ALL SELECT 'dim_line', 'line_id', 'max_length', count(*) FILTER (WHERE length(line_id) > 10) FROM dim_line
UNION ALL SELECT 'dim_line' AS table_name, 'line_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE line_name IS NULL) AS violations FROM dim_line
UNION ALL SELECT 'dim_line', 'line_name', 'max_length', count(*) FILTER (WHERE length(line_name) > 20) FROM dim_line
UNION ALL SELECT 'dim_line' AS table_name, 'is_ring_line' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_ring_line IS NULL) AS violations FROM dim_line
UNION ALL SELECT 'dim_line' AS table_name, 'delay_propensity' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE delay_propensity IS NULL) AS violations FROM dim_line
UNION ALL SELECT 'dim_line' AS table_name, 'line_category' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE line_category IS NULL) AS violations FROM dim_line
UNION ALL SELECT 'dim_line' AS table_name, 'insert_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE insert_date IS NULL) AS violations FROM dim_line
UNION ALL SELECT 'dim_line' AS table_name, 'modified_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE modified_date IS NULL) AS violations FROM dim_line
UNION ALL SELECT 'dim_station' AS table_name, 'station_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE station_id IS NULL) AS violations FROM dim_station
UNION ALL SELECT 'dim_station', 'station_id', 'max_length', count(*) FILTER (WHERE length(station_id) > 10) FROM dim_station
UNION ALL SELECT 'dim_station' AS table_name, 'station_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE station_name IS NULL) AS violations FROM dim_station
UNION ALL SELECT 'dim_station', 'station_name', 'max_length', count(*) FILTER (WHERE length(station_name) > 100) FROM dim_station
UNION ALL SELECT 'dim_station' AS table_name, 'is_major_hub' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_major_hub IS NULL) AS violations FROM dim_station
UNION ALL SELECT 'dim_station' AS table_name, 'location_category' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE location_category IS NULL) AS violations FROM dim_station
UNION ALL SELECT 'dim_station', 'location_category', 'max_length', count(*) FILTER (WHERE length(location_category) > 30) FROM dim_station
UNION ALL SELECT 'dim_station' AS table_name, 'effective_start_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE effective_start_date IS NULL) AS violations FROM dim_station
UNION ALL SELECT 'dim_station' AS table_name, 'is_current' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_current IS NULL) AS violations FROM dim_station
UNION ALL SELECT 'dim_weather' AS table_name, 'ts' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ts IS NULL) AS violations FROM dim_weather
UNION ALL SELECT 'dim_weather' AS table_name, 'temperature_c' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE temperature_c IS NULL) AS violations FROM dim_weather
UNION ALL SELECT 'dim_weather' AS table_name, 'precipitation_mm' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE precipitation_mm IS NULL) AS violations FROM dim_weather
UNION ALL SELECT 'dim_weather' AS table_name, 'wind_speed_kmh' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE wind_speed_kmh IS NULL) AS violations FROM dim_weather
UNION ALL SELECT 'dim_weather' AS table_name, 'weather_condition' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE weather_condition IS NULL) AS violations FROM dim_weather
UNION ALL SELECT 'dim_weather', 'weather_condition', 'max_length', count(*) FILTER (WHERE length(weather_condition) > 30) FROM dim_weather
UNION ALL SELECT 'dim_weather' AS table_name, 'temp_category' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE temp_category IS NULL) AS violations FROM dim_weather
UNION ALL SELECT 'dim_weather' AS table_name, 'data_source' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE data_source IS NULL) AS violations FROM dim_weather
UNION ALL SELECT 'dim_incident' AS table_name, 'incident_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE incident_id IS NULL) AS violations FROM dim_incident
UNION ALL SELECT 'dim_incident', 'incident_id', 'max_length', count(*) FILTER (WHERE length(incident_id) > 20) FROM dim_incident
UNION ALL SELECT 'dim_incident' AS table_name, 'incident_type' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE incident_type IS NULL) AS violations FROM dim_incident
UNION ALL SELECT 'dim_incident', 'incident_type', 'max_length', count(*) FILTER (WHERE length(incident_type) > 50) FROM dim_incident
UNION ALL SELECT 'dim_incident' AS table_name, 'delay_impact_factor' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE delay_impact_factor IS NULL) AS violations FROM dim_incident
UNION ALL SELECT 'dim_incident' AS table_name, 'line_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE line_id IS NULL) AS violations FROM dim_incident
UNION ALL SELECT 'dim_incident' AS table_name, 'incident_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE incident_date IS NULL) AS violations FROM dim_incident
UNION ALL SELECT 'dim_incident' AS table_name, 'incident_hour' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE incident_hour IS NULL) AS violations FROM dim_incident
UNION ALL SELECT 'dim_incident' AS table_name, 'severity_category' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE severity_category IS NULL) AS violations FROM dim_incident
UNION ALL SELECT 'fact_trip' AS table_name, 'trip_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE trip_id IS NULL) AS violations FROM fact_before_quarantine
UNION ALL SELECT 'fact_trip' AS table_name, 'line_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE line_key IS NULL) AS violations FROM fact_before_quarantine
UNION ALL SELECT 'fact_trip' AS table_name, 'start_station_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE start_station_key IS NULL) AS violations FROM fact_before_quarantine
UNION ALL SELECT 'fact_trip' AS table_name, 'end_station_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE end_station_key IS NULL) AS violations FROM fact_before_quarantine
UNION ALL SELECT 'fact_trip' AS table_name, 'date_key' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE date_key IS NULL) AS violations FROM fact_before_quarantine
UNION ALL SELECT 'fact_trip' AS table_name, 'scheduled_departure' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE scheduled_departure IS NULL) AS violations FROM fact_before_quarantine
UNION ALL SELECT 'fact_trip' AS table_name, 'delay_minutes' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE delay_minutes IS NULL) AS violations FROM fact_before_quarantine
UNION ALL SELECT 'fact_trip' AS table_name, 'is_delayed' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_delayed IS NULL) AS violations FROM fact_before_quarantine
UNION ALL SELECT 'fact_trip' AS table_name, 'is_cancelled' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_cancelled IS NULL) AS violations FROM fact_before_quarantine
UNION ALL SELECT 'fact_trip' AS table_name, 'is_peak_hour' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_peak_hour IS NULL) AS violations FROM fact_before_quarantine
UNION ALL SELECT 'fact_trip' AS table_name, 'delay_category' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE delay_category IS NULL) AS violations FROM fact_before_quarantine
UNION ALL SELECT 'fact_trip' AS table_name, 'time_of_day' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE time_of_day IS NULL) AS violations FROM fact_before_quarantine
UNION ALL SELECT 'fact_trip' AS table_name, 'performance_score' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE performance_score IS NULL) AS violations FROM fact_before_quarantine
UNION ALL SELECT 'dim_date', 'date_key', 'unique', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim_date GROUP BY date_key HAVING count(*) > 1)
) WHERE violations > 0
