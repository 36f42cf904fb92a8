SELECT delay_category, trip_count, CAST(CAST((trip_count * 20000 + total) // (2 * total) AS DECIMAL(18, 0)) / 100 AS DECIMAL(5, 2)) AS share_pct
FROM (SELECT delay_category, count(*) AS trip_count, sum(count(*)) OVER () AS total FROM fact GROUP BY delay_category)
