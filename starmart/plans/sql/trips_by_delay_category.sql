SELECT delay_category, count(*) AS trip_count FROM fact GROUP BY 1 ORDER BY 2 DESC, 1
