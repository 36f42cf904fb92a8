SELECT h.ts, count(f.trip_id) AS trips_affected
FROM (SELECT CAST(g AS TIMESTAMP) AS ts FROM generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-12-31 23:00:00', INTERVAL 1 HOUR) t(g)) h
LEFT JOIN fact f ON f.departure_hour = h.ts
WHERE h.ts NOT IN (SELECT ts FROM dim_weather)
GROUP BY 1
