SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_line', count(*) FROM dim_line
UNION ALL SELECT 'dim_station', count(*) FROM dim_station
UNION ALL SELECT 'dim_weather', count(*) FROM dim_weather
UNION ALL SELECT 'dim_incident', count(*) FROM dim_incident
UNION ALL SELECT 'fact_trip', count(*) FROM fact
UNION ALL SELECT 'fact_trip_quarantine', (SELECT count(*) FROM trips_prepared) - (SELECT count(*) FROM fact)
