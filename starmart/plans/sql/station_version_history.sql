SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY effective_start_date) AS INTEGER) AS version_no,
       station_name, is_major_hub, location_category, effective_start_date, effective_end_date, is_current
FROM dim_station WHERE station_id IN (SELECT station_id FROM dim_station GROUP BY 1 HAVING count(*) > 1)
ORDER BY station_id, effective_start_date
