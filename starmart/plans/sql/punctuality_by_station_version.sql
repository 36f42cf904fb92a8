SELECT s.station_id, s.effective_start_date, s.station_name, s.location_category,
       count(f.trip_id) AS trip_count,
       count(*) FILTER (WHERE f.is_delayed) AS delayed_count,
       count(*) FILTER (WHERE f.is_delayed) / nullif(count(f.trip_id), 0) AS delay_rate,
       count(*) FILTER (WHERE f.is_cancelled) AS cancelled_count,
       avg(f.delay_minutes) AS avg_delay
FROM dim_station s
LEFT JOIN fact f ON f.start_station_id = s.station_id AND f.scheduled_departure >= s.effective_start_date
                AND (s.effective_end_date IS NULL OR f.scheduled_departure < s.effective_end_date)
GROUP BY ALL
