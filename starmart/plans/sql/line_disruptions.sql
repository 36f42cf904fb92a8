, marked AS (
  SELECT *, delay_category IN ('Moderate', 'Severe', 'Cancelled') AS disrupted,
         row_number() OVER (PARTITION BY line_id ORDER BY scheduled_departure, trip_id)
         - row_number() OVER (PARTITION BY line_id, delay_category IN ('Moderate', 'Severe', 'Cancelled')
                              ORDER BY scheduled_departure, trip_id) AS run
  FROM fact
),
runs AS (
  SELECT line_id, arg_min(trip_id, (scheduled_departure, trip_id)) AS first_trip_id, min(scheduled_departure) AS first_departure,
         max(scheduled_departure) AS last_departure, count(*) AS trip_count, count(*) FILTER (WHERE is_cancelled) AS cancelled_count,
         max(delay_minutes) AS max_delay
  FROM marked WHERE disrupted GROUP BY line_id, run HAVING count(*) >= 3
)
SELECT *, EXISTS (SELECT 1 FROM dim_incident i WHERE i.line_id = r.line_id
                  AND date_trunc('minute', i.incident_start) BETWEEN r.first_departure - INTERVAL 3 HOUR AND r.last_departure) AS is_logged
FROM runs r
