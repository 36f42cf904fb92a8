SELECT 'trip_feed' AS source, min(t) AS earliest, max(t) AS latest, count(t) AS valid_rows
FROM (SELECT CAST(try_strptime(scheduled_departure_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS t FROM trip_feed)
UNION ALL SELECT 'weather_file', min(ts), max(ts), count(ts) FROM file_weather
UNION ALL SELECT 'weather_payloads', min(ts), max(ts), count(ts) FROM api_hours
UNION ALL SELECT 'incident_log', min(t), max(t), count(t)
FROM (SELECT CAST(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS t FROM incident_log)
UNION ALL SELECT 'completion_feed', min(t), max(t), count(t)
FROM (SELECT CAST(try_strptime(accm_txn_complete_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS t FROM completion_feed)
