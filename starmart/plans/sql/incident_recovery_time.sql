, hourly AS (
  SELECT line_id, departure_hour, count(*) AS trips, count(*) FILTER (WHERE is_delayed) AS delayed FROM fact GROUP BY ALL
),
usual AS (SELECT line_id, sum(delayed) / sum(trips) AS usual_rate FROM hourly GROUP BY ALL),
incidents AS (
  SELECT incident_id, line_id, incident_date + to_hours(incident_hour) AS started FROM dim_incident WHERE line_id IS NOT NULL
),
found AS (
  SELECT i.incident_id, min(h.departure_hour) AS recovered_hour
  FROM incidents i JOIN hourly h ON h.line_id = i.line_id AND h.departure_hour > i.started JOIN usual u ON u.line_id = i.line_id
  WHERE h.delayed / h.trips <= u.usual_rate
  GROUP BY ALL
)
SELECT i.incident_id, i.line_id, u.usual_rate, f.recovered_hour,
       CAST(date_diff('hour', i.started, f.recovered_hour) AS INTEGER) AS recovery_hours
FROM incidents i LEFT JOIN usual u USING (line_id) LEFT JOIN found f USING (incident_id)
