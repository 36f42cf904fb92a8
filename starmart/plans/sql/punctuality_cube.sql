SELECT CAST(grouping(month_key, line_id, delay_category) AS INTEGER) AS grouping_id, month_key, line_id, delay_category,
       count(*) AS trip_count, avg(delay_minutes) AS avg_delay
FROM (SELECT CAST(year(scheduled_departure) * 100 + month(scheduled_departure) AS INTEGER) AS month_key, * FROM fact)
GROUP BY CUBE (month_key, line_id, delay_category)
