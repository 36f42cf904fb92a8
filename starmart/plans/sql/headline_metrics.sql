SELECT count(*) AS total_trips, min(scheduled_departure) AS first_departure, max(scheduled_departure) AS last_departure,
       count(*) FILTER (WHERE delay_minutes <= 0) AS on_time,
       count(*) FILTER (WHERE delay_minutes BETWEEN 1 AND 5) AS minor,
       count(*) FILTER (WHERE delay_minutes BETWEEN 6 AND 15) AS moderate,
       count(*) FILTER (WHERE delay_minutes > 15) AS severe,
       count(*) FILTER (WHERE is_cancelled) AS cancelled,
       max(delay_minutes) AS max_delay
FROM fact
