SELECT a.line_id, a.full_date, sum(b.n) AS trips_in_window, sum(b.s) / sum(b.n) AS rolling_avg_delay
FROM (SELECT line_id, CAST(scheduled_departure AS DATE) AS full_date FROM fact GROUP BY 1, 2) a
JOIN (SELECT line_id, CAST(scheduled_departure AS DATE) AS full_date, count(*) AS n, sum(delay_minutes) AS s FROM fact GROUP BY 1, 2) b
  ON a.line_id = b.line_id AND b.full_date BETWEEN a.full_date - INTERVAL 6 DAY AND a.full_date
GROUP BY 1, 2
