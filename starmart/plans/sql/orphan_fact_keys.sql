SELECT count(*) AS total_trips,
       count(*) FILTER (WHERE line_id IS NULL OR line_id NOT IN (SELECT line_id FROM dim_line)) AS missing_line,
       count(*) FILTER (WHERE start_station_id IS NULL OR start_station_id NOT IN (SELECT station_id FROM dim_station WHERE is_current)) AS missing_start_station,
       count(*) FILTER (WHERE end_station_id IS NULL OR end_station_id NOT IN (SELECT station_id FROM dim_station WHERE is_current)) AS missing_end_station,
       count(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM dim_date)) AS missing_date
FROM trips_prepared
