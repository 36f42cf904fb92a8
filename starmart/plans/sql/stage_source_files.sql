SELECT 'trip_feed' AS staging_table, count(*) AS row_count FROM trip_feed
UNION ALL SELECT 'line_feed', count(*) FROM line_feed
UNION ALL SELECT 'station_feed', count(*) FROM station_feed
UNION ALL SELECT 'incident_log', count(*) FROM incident_log
UNION ALL SELECT 'weather_file', count(*) FROM weather_file
UNION ALL SELECT 'completion_feed', count(*) FROM completion_feed
