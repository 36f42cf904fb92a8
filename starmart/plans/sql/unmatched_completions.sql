SELECT txn_id, count(*) AS notices FROM completion_feed
WHERE txn_id NOT IN (SELECT trip_id FROM fact) GROUP BY 1
