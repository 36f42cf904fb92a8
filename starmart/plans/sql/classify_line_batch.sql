SELECT line_id, CASE WHEN line_id IN (SELECT line_id FROM line_feed WHERE batch_id = 1) THEN 'update' ELSE 'insert' END AS action
FROM (SELECT DISTINCT line_id FROM line_feed WHERE batch_id = 2)
