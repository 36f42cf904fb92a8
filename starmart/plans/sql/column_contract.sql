SELECT c.column_name, c.data_type, c.declared_nullable,
       CAST(CASE c.null_rule WHEN 'none' THEN 0 WHEN 'all' THEN n.total WHEN 'weather' THEN n.no_weather
                             ELSE n.not_completed END AS BIGINT) AS null_count
FROM (VALUES
  ('trip_key', 'bigint', false, 'none'), ('trip_id', 'bigint', false, 'none'), ('line_key', 'bigint', false, 'none'),
  ('start_station_key', 'bigint', false, 'none'), ('end_station_key', 'bigint', false, 'none'),
  ('date_key', 'int', false, 'none'), ('weather_key', 'bigint', true, 'weather'), ('incident_key', 'bigint', true, 'all'),
  ('scheduled_departure', 'timestamp_ntz', false, 'none'), ('delay_minutes', 'int', false, 'none'),
  ('is_delayed', 'boolean', false, 'none'), ('is_cancelled', 'boolean', false, 'none'),
  ('is_peak_hour', 'boolean', false, 'none'), ('delay_category', 'string', false, 'none'),
  ('time_of_day', 'string', false, 'none'), ('trip_duration_cat', 'string', true, 'all'),
  ('performance_score', 'int', false, 'none'), ('accm_txn_create_time', 'timestamp_ntz', true, 'none'),
  ('accm_txn_complete_time', 'timestamp_ntz', true, 'completion'),
  ('txn_process_time_hours', 'int', true, 'completion'), ('insert_date', 'timestamp_ntz', false, 'none'),
  ('modified_date', 'timestamp_ntz', false, 'none')) c(column_name, data_type, declared_nullable, null_rule)
CROSS JOIN (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE f.departure_hour NOT IN (SELECT ts FROM dim_weather)) AS no_weather,
         count(*) FILTER (WHERE f.trip_id NOT IN (
           SELECT txn_id FROM completion_feed WHERE try_strptime(accm_txn_complete_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS not_completed
  FROM fact f) n
