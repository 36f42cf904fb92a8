SELECT f.trip_id, f.scheduled_departure, d.full_date, d.month_name, d.quarter, d.season, d.is_weekend, d.holiday_name,
       l.line_id, l.line_name, l.line_category,
       s.station_id AS start_station_id, s.station_name AS start_station_name, s.location_category AS start_location,
       e.station_id AS end_station_id, e.station_name AS end_station_name, e.location_category AS end_location,
       w.weather_condition, w.temp_category, f.time_of_day, f.is_peak_hour, f.is_delayed, f.is_cancelled,
       f.delay_minutes, f.delay_category, f.performance_score
FROM fact f
JOIN dim_date d ON d.date_key = f.date_key
JOIN dim_line l ON l.line_id = f.line_id
JOIN dim_station s ON s.station_id = f.start_station_id AND s.is_current
JOIN dim_station e ON e.station_id = f.end_station_id AND e.is_current
LEFT JOIN dim_weather w ON w.ts = f.departure_hour
