SELECT * FROM (SELECT f.trip_id, TIMESTAMP '2024-01-15 12:30:00' AS accm_txn_create_time, c.done AS accm_txn_complete_time,
        CAST(CASE WHEN c.done IS NOT NULL THEN date_diff('day', DATE '2024-01-15', CAST(c.done AS DATE)) * 24 + hour(c.done) - 12 END AS INTEGER) AS txn_process_time_hours,
        TIMESTAMP '2024-01-15 12:30:00' AS modified_date
 FROM fact f LEFT JOIN (SELECT txn_id, max(CAST(try_strptime(accm_txn_complete_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) AS done
                        FROM completion_feed GROUP BY 1) c ON c.txn_id = f.trip_id)
