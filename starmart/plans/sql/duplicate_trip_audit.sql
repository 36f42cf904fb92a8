SELECT trip_id, count(*) AS deliveries,
       count(DISTINCT (line_id, start_station_id, end_station_id, scheduled_departure_time, is_peak_hour, is_delayed, delay_minutes, is_cancelled)) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM trip_feed GROUP BY trip_id HAVING count(*) > 1
