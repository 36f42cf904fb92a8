SELECT severity_category, count(*) AS incident_count FROM dim_incident GROUP BY 1
