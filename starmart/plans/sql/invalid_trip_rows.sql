SELECT trip_id, received_at, reason, raw_value FROM (
  SELECT trip_id, received_at,
         CASE WHEN try_strptime(scheduled_departure_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_departure'
              WHEN NOT coalesce(regexp_full_match(trim(delay_minutes), '-?[0-9]+'), false) THEN 'bad_delay'
              WHEN line_id IS NULL THEN 'missing_line'
              WHEN start_station_id IS NULL OR end_station_id IS NULL THEN 'missing_station' END AS reason,
         CASE WHEN try_strptime(scheduled_departure_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN scheduled_departure_time
              WHEN NOT coalesce(regexp_full_match(trim(delay_minutes), '-?[0-9]+'), false) THEN delay_minutes END AS raw_value
  FROM trip_feed) WHERE reason IS NOT NULL
