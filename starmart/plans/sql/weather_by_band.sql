SELECT temp_category, count(*) AS hour_count, min(temperature_c) AS min_temp, max(temperature_c) AS max_temp
FROM dim_weather GROUP BY 1
ORDER BY CASE temp_category WHEN 'Cold' THEN 1 WHEN 'Mild' THEN 2 WHEN 'Warm' THEN 3 ELSE 4 END
