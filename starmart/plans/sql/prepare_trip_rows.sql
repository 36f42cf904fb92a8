SELECT * FROM trips_prepared
