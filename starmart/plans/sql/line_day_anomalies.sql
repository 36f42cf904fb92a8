SELECT line_id, full_date, day_avg_delay, (day_avg_delay - m) / s AS z_score
FROM (SELECT *, avg(day_avg_delay) OVER (PARTITION BY line_id) AS m, stddev_samp(day_avg_delay) OVER (PARTITION BY line_id) AS s,
             count(*) OVER (PARTITION BY line_id) AS days
      FROM (SELECT line_id, CAST(scheduled_departure AS DATE) AS full_date, avg(delay_minutes) AS day_avg_delay FROM fact GROUP BY 1, 2))
WHERE days >= 2 AND s > 0 AND (day_avg_delay - m) / s > 3
