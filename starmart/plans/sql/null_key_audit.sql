SELECT count(*) AS total_rows, 0::BIGINT AS null_line_key, 0::BIGINT AS null_start_station_key, 0::BIGINT AS null_end_station_key,
       0::BIGINT AS null_date_key, count(*) FILTER (WHERE w.ts IS NULL) AS null_weather_key, count(*) AS null_incident_key
FROM fact f LEFT JOIN dim_weather w ON w.ts = f.departure_hour
