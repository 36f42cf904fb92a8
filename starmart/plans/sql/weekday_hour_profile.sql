SELECT dayname(scheduled_departure) AS day_of_week, CAST(hour(scheduled_departure) AS INTEGER) AS hour,
       count(*) AS trip_count, CAST(count(*) FILTER (WHERE is_delayed) AS DOUBLE) / count(*) AS delay_rate,
       avg(delay_minutes) AS avg_delay
FROM fact GROUP BY 1, 2
