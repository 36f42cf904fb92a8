SELECT CAST(batch_id AS INTEGER) AS batch_id, station_id,
       CASE WHEN prev_batch IS NULL THEN 'new'
            WHEN prev_name IS DISTINCT FROM station_name OR prev_loc IS DISTINCT FROM location_category THEN 'historical'
            WHEN prev_hub IS DISTINCT FROM is_major_hub THEN 'in_place'
            ELSE 'unchanged' END AS change_type
FROM (SELECT *, lag(batch_id) OVER w AS prev_batch, lag(station_name) OVER w AS prev_name,
             lag(location_category) OVER w AS prev_loc, lag(is_major_hub) OVER w AS prev_hub
      FROM station_reduced WINDOW w AS (PARTITION BY station_id ORDER BY batch_id))
WHERE batch_id > (SELECT min(batch_id) FROM station_feed)
