SELECT l.line_id, l.delay_propensity, m.trip_count, m.delay_rate, m.avg_delay,
       CAST(CASE WHEN l.delay_propensity IS NOT NULL THEN dense_rank() OVER (ORDER BY l.delay_propensity DESC NULLS LAST) END AS INTEGER) AS propensity_rank,
       CAST(dense_rank() OVER (ORDER BY m.delay_rate DESC) AS INTEGER) AS delay_rate_rank
FROM (SELECT line_id, count(*) AS trip_count, CAST(count(*) FILTER (WHERE is_delayed) AS DOUBLE) / count(*) AS delay_rate,
             avg(delay_minutes) AS avg_delay FROM fact GROUP BY line_id) m
JOIN dim_line l USING (line_id)
