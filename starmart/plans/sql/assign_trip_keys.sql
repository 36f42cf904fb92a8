SELECT trip_id, row_number() OVER (ORDER BY trip_id) AS trip_key FROM trips_prepared
