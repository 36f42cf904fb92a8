SELECT i.incident_id, i.line_id, count(f.trip_id) AS trips_in_window,
       count(f.trip_id) FILTER (WHERE f.is_delayed) AS delayed_in_window, avg(f.delay_minutes) AS avg_delay
FROM dim_incident i
LEFT JOIN fact f ON f.line_id = i.line_id AND f.scheduled_departure >= i.incident_start
                AND f.scheduled_departure < i.incident_start + INTERVAL 3 HOUR
WHERE i.line_id IS NOT NULL
GROUP BY 1, 2
