SELECT line_id,
       count(*) FILTER (WHERE delay_category = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE delay_category = 'None') AS "none",
       count(*) FILTER (WHERE delay_category = 'Minor') AS minor,
       count(*) FILTER (WHERE delay_category = 'Moderate') AS moderate,
       count(*) FILTER (WHERE delay_category = 'Severe') AS severe,
       count(*) AS total
FROM fact GROUP BY line_id
