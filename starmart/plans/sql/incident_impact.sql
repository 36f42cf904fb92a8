SELECT incident_severity, count(*) AS trip_count,
       count(*) FILTER (WHERE is_delayed) AS delayed_count,
       CAST(count(*) FILTER (WHERE is_delayed) AS DOUBLE) / count(*) AS delay_rate,
       count(*) FILTER (WHERE is_cancelled) AS cancelled_count,
       CAST(count(*) FILTER (WHERE is_cancelled) AS DOUBLE) / count(*) AS cancel_rate,
       avg(delay_minutes) AS avg_delay,
       max(delay_minutes) AS max_delay,
       avg(performance_score) AS avg_score
FROM (SELECT f.*, coalesce(w.worst, 'None') AS incident_severity
      FROM fact f LEFT JOIN (
        SELECT line_id, incident_date,
               CASE max(CASE severity_category WHEN 'High' THEN 3 WHEN 'Medium' THEN 2 ELSE 1 END)
                    WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' ELSE 'Low' END AS worst
        FROM dim_incident WHERE line_id IS NOT NULL AND incident_date IS NOT NULL GROUP BY 1, 2) w
      ON w.line_id = f.line_id AND w.incident_date = CAST(f.scheduled_departure AS DATE))
GROUP BY 1
