SELECT station_id, station_name, is_major_hub, location_category, effective_start_date FROM dim_station
WHERE effective_start_date <= TIMESTAMP '2024-06-01 00:00:00'
  AND (effective_end_date IS NULL OR effective_end_date > TIMESTAMP '2024-06-01 00:00:00')
