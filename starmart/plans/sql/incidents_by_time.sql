SELECT 'time_of_day' AS "grouping",
       CASE WHEN incident_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN incident_hour BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN incident_hour BETWEEN 18 AND 21 THEN 'Evening' ELSE 'Night' END AS label, count(*) AS incident_count
FROM dim_incident GROUP BY 2
UNION ALL SELECT 'date', strftime(incident_date, '%Y-%m-%d'), count(*) FROM dim_incident GROUP BY 2
UNION ALL SELECT 'month', strftime(incident_date, '%Y-%m'), count(*) FROM dim_incident GROUP BY 2
