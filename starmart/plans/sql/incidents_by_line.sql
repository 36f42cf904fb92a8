SELECT line_id, count(*) AS incident_count FROM dim_incident WHERE line_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
