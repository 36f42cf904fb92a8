SELECT line_id, CAST(rank AS INTEGER) AS rank, trip_id, delay_minutes, scheduled_departure
FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY delay_minutes DESC, trip_id) AS rank FROM fact)
WHERE rank <= 3
