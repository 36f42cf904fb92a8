SELECT scope, trip_count, CAST(CAST((trip_count * 20000 + total) // (2 * total) AS DECIMAL(18, 0)) / 100 AS DECIMAL(5, 2)) AS share_pct
FROM (SELECT CASE WHEN s.location_category IS NOT NULL AND s.location_category = e.location_category THEN 'local' ELSE 'cross_city' END AS scope,
             count(*) AS trip_count, sum(count(*)) OVER () AS total
      FROM fact f
      JOIN (SELECT * FROM dim_station WHERE is_current) s ON s.station_id = f.start_station_id
      JOIN (SELECT * FROM dim_station WHERE is_current) e ON e.station_id = f.end_station_id
      GROUP BY 1)
