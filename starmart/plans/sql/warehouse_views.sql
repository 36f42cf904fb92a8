-- Shared views of the rail warehouse, written independently of the Spark jobs for DuckDB over the
-- raw extracts.  Query files start after these definitions (they are joined as one WITH clause).
trips_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY trip_id
    ORDER BY received_at DESC, line_id DESC NULLS LAST, start_station_id DESC NULLS LAST,
             end_station_id DESC NULLS LAST, scheduled_departure_time DESC NULLS LAST,
             is_peak_hour DESC NULLS LAST, is_delayed DESC NULLS LAST, delay_minutes DESC NULLS LAST,
             is_cancelled DESC NULLS LAST) AS rn
  FROM trip_feed
),
trips_typed AS (
  SELECT trip_id, line_id, start_station_id, end_station_id,
         CAST(try_strptime(scheduled_departure_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS scheduled_departure,
         TRY_CAST(trim(delay_minutes) AS INTEGER) AS delay_minutes,
         coalesce(lower(rtrim(is_delayed)) = 'true', false) AS is_delayed,
         coalesce(lower(rtrim(is_cancelled)) = 'true', false) AS is_cancelled,
         coalesce(lower(rtrim(is_peak_hour)) = 'true', false) AS is_peak_hour
  FROM trips_ranked
  WHERE rn = 1
    AND try_strptime(scheduled_departure_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND coalesce(regexp_full_match(trim(delay_minutes), '-?[0-9]+'), false)
),
trips_prepared AS (
  SELECT trip_id, line_id, start_station_id, end_station_id, scheduled_departure,
         CAST(year(scheduled_departure) * 10000 + month(scheduled_departure) * 100 + day(scheduled_departure) AS INTEGER) AS date_key,
         date_trunc('hour', scheduled_departure) AS departure_hour,
         delay_minutes, is_delayed, is_cancelled, is_peak_hour,
         CASE WHEN is_cancelled THEN 'Cancelled' WHEN delay_minutes = 0 THEN 'None' WHEN delay_minutes <= 5 THEN 'Minor'
              WHEN delay_minutes <= 15 THEN 'Moderate' ELSE 'Severe' END AS delay_category,
         CASE WHEN hour(scheduled_departure) BETWEEN 6 AND 11 THEN 'Morning'
              WHEN hour(scheduled_departure) BETWEEN 12 AND 17 THEN 'Afternoon'
              WHEN hour(scheduled_departure) BETWEEN 18 AND 21 THEN 'Evening' ELSE 'Night' END AS time_of_day,
         CAST(CASE WHEN is_cancelled THEN 0 WHEN delay_minutes = 0 THEN 100 WHEN delay_minutes <= 5 THEN 75
              WHEN delay_minutes <= 15 THEN 50 ELSE 25 END AS INTEGER) AS performance_score
  FROM trips_typed
),
line_batches AS (SELECT batch_id, max(extracted_at) AS load_ts FROM line_feed GROUP BY batch_id),
line_reduced AS (
  SELECT f.*, b.load_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, line_id
      ORDER BY extracted_at DESC, line_name DESC NULLS LAST, is_ring_line DESC NULLS LAST, delay_propensity DESC NULLS LAST) AS rn
    FROM line_feed) f JOIN line_batches b USING (batch_id)
  WHERE rn = 1
),
dim_line AS (
  SELECT line_id, line_name,
         coalesce(lower(rtrim(is_ring_line)) = 'true', false) AS is_ring_line, delay_propensity,
         CASE WHEN coalesce(lower(rtrim(is_ring_line)) = 'true', false) THEN 'Ring' ELSE 'Suburban' END AS line_category,
         first_load AS insert_date, load_ts AS modified_date
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY batch_id DESC) AS last_rn,
               first_value(load_ts) OVER (PARTITION BY line_id ORDER BY batch_id) AS first_load
        FROM line_reduced)
  WHERE last_rn = 1
),
station_batches AS (SELECT batch_id, max(extracted_at) AS load_ts FROM station_feed GROUP BY batch_id),
station_reduced AS (
  SELECT f.station_id, f.name AS station_name, coalesce(lower(rtrim(f.is_major_hub)) = 'true', false) AS is_major_hub,
         f.location_category, f.batch_id, b.load_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, station_id
          ORDER BY extracted_at DESC, name DESC NULLS LAST, is_major_hub DESC NULLS LAST, location_category DESC NULLS LAST) AS rn
        FROM station_feed) f JOIN station_batches b USING (batch_id)
  WHERE rn = 1
),
station_seq AS (
  SELECT *, CASE WHEN lag(batch_id) OVER w IS NULL
                   OR lag(station_name) OVER w IS DISTINCT FROM station_name
                   OR lag(location_category) OVER w IS DISTINCT FROM location_category THEN 1 ELSE 0 END AS opens
  FROM station_reduced WINDOW w AS (PARTITION BY station_id ORDER BY batch_id)
),
station_numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY station_id ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS version_seq
  FROM station_seq
),
station_version_rows AS (
  SELECT station_id, version_seq, station_name, is_major_hub, location_category,
         min(load_ts) OVER (PARTITION BY station_id, version_seq) AS effective_start_date,
         row_number() OVER (PARTITION BY station_id, version_seq ORDER BY batch_id DESC) AS last_rn
  FROM station_numbered
),
dim_station AS (
  SELECT station_id, station_name, is_major_hub, location_category, effective_start_date,
         lead(effective_start_date) OVER (PARTITION BY station_id ORDER BY version_seq) AS effective_end_date,
         lead(effective_start_date) OVER (PARTITION BY station_id ORDER BY version_seq) IS NULL AS is_current
  FROM station_version_rows WHERE last_rn = 1
),
calendar AS (
  SELECT CAST(d AS DATE) AS full_date FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d)
),
dim_date AS (
  SELECT CAST(year(c.full_date) * 10000 + month(c.full_date) * 100 + day(c.full_date) AS INTEGER) AS date_key,
         c.full_date, dayname(c.full_date) AS day_of_week, CAST(day(c.full_date) AS INTEGER) AS day_number,
         CAST(month(c.full_date) AS INTEGER) AS month_number, monthname(c.full_date) AS month_name,
         'Q' || CAST(quarter(c.full_date) AS VARCHAR) AS quarter, CAST(year(c.full_date) AS INTEGER) AS year,
         CASE WHEN month(c.full_date) IN (3, 4, 5) THEN 'Spring' WHEN month(c.full_date) IN (6, 7, 8) THEN 'Summer'
              WHEN month(c.full_date) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season,
         dayofweek(c.full_date) IN (0, 6) AS is_weekend,
         h.holiday_name IS NOT NULL AS is_public_holiday, h.holiday_name
  FROM calendar c LEFT JOIN holiday_dates h ON h.full_date = c.full_date
),
file_weather AS (
  SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts, temperature_c, precipitation_mm,
         wind_speed_kmh, weather_condition
  FROM weather_file
),
file_best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ts ORDER BY temperature_c DESC NULLS LAST,
                   precipitation_mm DESC NULLS LAST, wind_speed_kmh DESC NULLS LAST, weather_condition DESC NULLS LAST) AS rn
                 FROM file_weather WHERE ts IS NOT NULL)
  WHERE rn = 1
),
payload_ok AS (
  SELECT * FROM weather_payloads
  WHERE hourly IS NOT NULL
    AND len(hourly.time) = len(hourly.temperature_2m) AND len(hourly.time) = len(hourly.precipitation)
    AND len(hourly.time) = len(hourly.wind_speed_10m) AND len(hourly.time) = len(hourly.weather_code)
),
api_hours AS (
  SELECT payload_id, fetched_at,
         CAST(strptime(hourly.time[i], '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS ts,
         hourly.temperature_2m[i] AS temperature_c, hourly.precipitation[i] AS precipitation_mm,
         hourly.wind_speed_10m[i] AS wind_speed_kmh, hourly.weather_code[i] AS weather_code,
         CASE WHEN hourly.weather_code[i] = 0 THEN 'Clear'
              WHEN hourly.weather_code[i] IN (1, 2) THEN 'Partly Cloudy'
              WHEN hourly.weather_code[i] = 3 THEN 'Cloudy'
              WHEN hourly.weather_code[i] IN (51, 53, 55, 61, 63, 65, 80, 81, 82) THEN 'Rainy'
              WHEN hourly.weather_code[i] IN (71, 73, 75, 77, 85, 86) THEN 'Snowy'
              WHEN hourly.weather_code[i] IN (95, 96, 99) THEN 'Stormy'
              ELSE 'Cloudy' END AS weather_condition
  FROM (SELECT *, generate_subscripts(hourly.time, 1) AS i FROM payload_ok)
),
api_best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ts ORDER BY fetched_at DESC, payload_id DESC) AS rn FROM api_hours)
  WHERE rn = 1
),
merged_weather AS (
  SELECT ts, temperature_c, precipitation_mm, wind_speed_kmh, weather_condition, 'Kaggle' AS data_source FROM file_best
  UNION ALL
  SELECT a.ts, a.temperature_c, a.precipitation_mm, a.wind_speed_kmh, a.weather_condition, 'Open-Meteo' AS data_source
  FROM api_best a WHERE NOT EXISTS (SELECT 1 FROM file_best f WHERE f.ts = a.ts)
),
dim_weather AS (
  SELECT *, CASE WHEN temperature_c < 5 THEN 'Cold' WHEN temperature_c < 15 THEN 'Mild'
                 WHEN temperature_c < 25 THEN 'Warm' ELSE 'Hot' END AS temp_category
  FROM merged_weather
),
incident_best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC,
                   "timestamp" DESC NULLS LAST, incident_type DESC NULLS LAST, delay_impact_factor DESC NULLS LAST,
                   line_id DESC NULLS LAST) AS rn FROM incident_log)
  WHERE rn = 1
),
dim_incident AS (
  SELECT i.incident_id, i.incident_type, i.delay_impact_factor, l.line_id,
         CAST(CAST(try_strptime(i."timestamp", '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS DATE) AS incident_date,
         CAST(hour(CAST(try_strptime(i."timestamp", '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) AS INTEGER) AS incident_hour,
         CAST(try_strptime(i."timestamp", '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS incident_start,
         CASE WHEN i.delay_impact_factor <= 2 THEN 'Low' WHEN i.delay_impact_factor <= 5 THEN 'Medium' ELSE 'High' END AS severity_category
  FROM incident_best i LEFT JOIN dim_line l ON l.line_id = i.line_id
),
fact AS (
  SELECT t.* FROM trips_prepared t
  WHERE t.line_id IN (SELECT line_id FROM dim_line)
    AND t.start_station_id IN (SELECT station_id FROM dim_station WHERE is_current)
    AND t.end_station_id IN (SELECT station_id FROM dim_station WHERE is_current)
    AND t.date_key IN (SELECT date_key FROM dim_date)
),
measures_base AS (
  SELECT f.*, w.weather_condition, w.temp_category
  FROM fact f LEFT JOIN dim_weather w ON w.ts = f.departure_hour
)
