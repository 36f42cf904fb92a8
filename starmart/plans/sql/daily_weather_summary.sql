SELECT CAST(ts AS DATE) AS full_date, count(*) AS hours, min(temperature_c) AS min_temp, max(temperature_c) AS max_temp,
       avg(temperature_c) AS avg_temp, sum(precipitation_mm) AS total_precip, max(wind_speed_kmh) AS max_wind
FROM dim_weather GROUP BY 1
