SELECT CASE grouping(year, quarter, month, full_date) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter'
            WHEN 7 THEN 'year' ELSE 'all' END AS level, year, quarter, month, full_date,
       count(*) AS trip_count, count(*) FILTER (WHERE is_delayed) AS delayed_count, avg(delay_minutes) AS avg_delay
FROM (SELECT CAST(year(scheduled_departure) AS INTEGER) AS year, CAST(quarter(scheduled_departure) AS INTEGER) AS quarter,
             CAST(month(scheduled_departure) AS INTEGER) AS month, CAST(scheduled_departure AS DATE) AS full_date, * EXCLUDE (date_key)
      FROM fact)
GROUP BY ROLLUP (year, quarter, month, full_date)
