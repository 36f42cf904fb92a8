SELECT payload_id, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text, fetched_at, temperature_c, precipitation_mm,
       wind_speed_kmh, weather_code, weather_condition FROM api_hours
