, line_judged AS (
  SELECT *, line_id IS NOT NULL AND line_name IS NOT NULL AND delay_propensity IS NOT NULL
            AND length(line_id) <= 10 AND length(line_name) <= 20 AS ok FROM line_feed
),
station_judged AS (
  SELECT *, station_id IS NOT NULL AND name IS NOT NULL AND location_category IS NOT NULL
            AND length(station_id) <= 10 AND length(name) <= 100 AND length(location_category) <= 30 AS ok FROM station_feed
),
station_ok AS (
  SELECT station_id, batch_id, name, location_category FROM station_judged WHERE ok
  QUALIFY row_number() OVER (PARTITION BY batch_id, station_id ORDER BY extracted_at DESC, name DESC, is_major_hub DESC NULLS LAST,
                             location_category DESC) = 1
),
station_changes AS (
  SELECT station_id, lag(batch_id) OVER w IS NULL OR lag(name) OVER w <> name OR lag(location_category) OVER w <> location_category AS opens
  FROM station_ok WINDOW w AS (PARTITION BY station_id ORDER BY batch_id)
),
file_judged AS (
  SELECT ts, ts IS NOT NULL AND temperature_c IS NOT NULL AND precipitation_mm IS NOT NULL AND wind_speed_kmh IS NOT NULL
             AND weather_condition IS NOT NULL AND length(weather_condition) <= 30 AS ok FROM file_weather
),
api_judged AS (
  SELECT ts, ts IS NOT NULL AND temperature_c IS NOT NULL AND precipitation_mm IS NOT NULL AND wind_speed_kmh IS NOT NULL AS ok FROM api_hours
),
incident_judged AS (
  SELECT incident_id, coalesce(incident_id IS NOT NULL AND incident_type IS NOT NULL AND delay_impact_factor IS NOT NULL
         AND length(incident_id) <= 20 AND length(incident_type) <= 50
         AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
         AND EXISTS (SELECT 1 FROM line_judged l WHERE l.ok AND l.line_id = i.line_id), false) AS ok
  FROM incident_log i
),
checked_fact AS (
  SELECT count(*) AS trips, count(*) FILTER (
    WHERE EXISTS (SELECT 1 FROM line_judged l WHERE l.ok AND l.line_id = t.line_id)
      AND EXISTS (SELECT 1 FROM station_ok s WHERE s.station_id = t.start_station_id)
      AND EXISTS (SELECT 1 FROM station_ok s WHERE s.station_id = t.end_station_id)
      AND EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = t.date_key)) AS loaded
  FROM trips_prepared t
)
SELECT 'dim_date' AS table_name, count(*) AS row_count, 0 AS rejected_rows FROM dim_date
UNION ALL SELECT 'dim_line', count(DISTINCT line_id) FILTER (WHERE ok), count(*) FILTER (WHERE ok IS NOT TRUE) FROM line_judged
UNION ALL SELECT 'dim_station', (SELECT count(*) FROM station_changes WHERE opens), count(*) FILTER (WHERE ok IS NOT TRUE) FROM station_judged
UNION ALL SELECT 'dim_weather', count(DISTINCT ts) FILTER (WHERE ok), count(*) FILTER (WHERE ok IS NOT TRUE)
  FROM (SELECT * FROM file_judged UNION ALL SELECT * FROM api_judged)
UNION ALL SELECT 'dim_incident', count(DISTINCT incident_id) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM incident_judged
UNION ALL SELECT 'fact_trip', loaded, trips - loaded FROM checked_fact
