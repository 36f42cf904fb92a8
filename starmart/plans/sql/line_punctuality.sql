SELECT *, CAST(dense_rank() OVER (ORDER BY delay_rate DESC) AS INTEGER) AS delay_rank
FROM (SELECT line_id, count(*) AS trip_count,
       count(*) FILTER (WHERE is_delayed) AS delayed_count,
       CAST(count(*) FILTER (WHERE is_delayed) AS DOUBLE) / count(*) AS delay_rate,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_count,
       CAST(count(*) FILTER (WHERE is_cancelled) AS DOUBLE) / count(*) AS cancel_rate,
       avg(delay_minutes) AS avg_delay,
       max(delay_minutes) AS max_delay,
       avg(performance_score) AS avg_score FROM fact GROUP BY line_id)
