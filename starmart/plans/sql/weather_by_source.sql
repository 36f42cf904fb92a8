SELECT data_source, count(*) AS hour_count FROM dim_weather GROUP BY 1
