SELECT CAST(t.received_at AS DATE) AS received_date, count(*) AS delivered,
       count(*) FILTER (WHERE t.rn = 1 AND t.trip_id IN (SELECT trip_id FROM fact)) AS loaded,
       count(*) FILTER (WHERE t.rn = 1 AND t.trip_id IN (SELECT trip_id FROM trips_prepared)
                              AND t.trip_id NOT IN (SELECT trip_id FROM fact)) AS quarantined,
       count(*) FILTER (WHERE t.rn = 1 AND t.trip_id NOT IN (SELECT trip_id FROM trips_prepared)) AS invalid,
       count(*) FILTER (WHERE t.rn > 1) AS superseded
FROM trips_ranked t
GROUP BY ALL
