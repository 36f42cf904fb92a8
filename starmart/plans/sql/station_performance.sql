SELECT station_id, role, count(*) AS trip_count,
       count(*) FILTER (WHERE is_delayed) AS delayed_count,
       CAST(count(*) FILTER (WHERE is_delayed) AS DOUBLE) / count(*) AS delay_rate,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_count,
       CAST(count(*) FILTER (WHERE is_cancelled) AS DOUBLE) / count(*) AS cancel_rate,
       avg(delay_minutes) AS avg_delay,
       max(delay_minutes) AS max_delay,
       avg(performance_score) AS avg_score
FROM (SELECT start_station_id AS station_id, 'start' AS role, * FROM fact
      UNION ALL SELECT end_station_id AS station_id, 'end' AS role, * FROM fact) GROUP BY 1, 2
