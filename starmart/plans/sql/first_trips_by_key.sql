SELECT trip_id, scheduled_departure, delay_minutes, delay_category, performance_score FROM fact ORDER BY trip_id LIMIT 10
