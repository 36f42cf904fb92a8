SELECT CASE grouping(line_id, start_station_id) WHEN 0 THEN 'station' WHEN 1 THEN 'line' ELSE 'network' END AS level,
       line_id, start_station_id, count(*) AS trip_count, count(*) FILTER (WHERE is_delayed) AS delayed_count,
       avg(delay_minutes) AS avg_delay
FROM fact GROUP BY ROLLUP (line_id, start_station_id)
