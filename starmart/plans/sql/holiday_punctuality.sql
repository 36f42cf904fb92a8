SELECT day_type, count(*) AS trip_count,
       count(*) FILTER (WHERE is_delayed) AS delayed_count,
       CAST(count(*) FILTER (WHERE is_delayed) AS DOUBLE) / count(*) AS delay_rate,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_count,
       CAST(count(*) FILTER (WHERE is_cancelled) AS DOUBLE) / count(*) AS cancel_rate,
       avg(delay_minutes) AS avg_delay,
       max(delay_minutes) AS max_delay,
       avg(performance_score) AS avg_score
FROM (SELECT f.*, CASE WHEN d.is_public_holiday THEN 'holiday' WHEN d.is_weekend THEN 'weekend' ELSE 'weekday' END AS day_type
      FROM fact f JOIN dim_date d USING (date_key)) GROUP BY 1
