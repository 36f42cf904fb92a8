, first_lines AS (SELECT line_id FROM line_feed WHERE batch_id = (SELECT min(batch_id) FROM line_feed)),
first_stations AS (SELECT station_id FROM station_feed WHERE batch_id = (SELECT min(batch_id) FROM station_feed)),
looked_up AS (
  SELECT trip_id,
         NOT EXISTS (SELECT 1 FROM first_lines l WHERE l.line_id = t.line_id) AS missing_line,
         NOT EXISTS (SELECT 1 FROM first_stations s WHERE s.station_id = t.start_station_id) AS missing_start_station,
         NOT EXISTS (SELECT 1 FROM first_stations s WHERE s.station_id = t.end_station_id) AS missing_end_station,
         NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = t.date_key) AS missing_date
  FROM trips_prepared t
)
SELECT *, trip_id IN (SELECT trip_id FROM fact) AS loaded
FROM looked_up
WHERE missing_line OR missing_start_station OR missing_end_station OR missing_date
