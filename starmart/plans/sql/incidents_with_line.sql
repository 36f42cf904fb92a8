SELECT incident_id, incident_type, severity_category, incident_date, incident_hour, line_id
FROM dim_incident WHERE line_id IS NOT NULL
