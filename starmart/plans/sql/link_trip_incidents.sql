, starts AS (SELECT incident_id, line_id, severity_category, date_trunc('minute', incident_start) AS started FROM dim_incident)
SELECT f.trip_id, i.incident_id, i.severity_category,
       CAST(floor(epoch(f.scheduled_departure - i.started) / 60) AS INTEGER) AS minutes_after_start
FROM fact f LEFT JOIN starts i ON i.line_id = f.line_id AND f.scheduled_departure >= i.started
                              AND f.scheduled_departure < i.started + INTERVAL 3 HOUR
QUALIFY row_number() OVER (
  PARTITION BY f.trip_id
  ORDER BY CASE i.severity_category WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END, i.started DESC, i.incident_id) = 1
