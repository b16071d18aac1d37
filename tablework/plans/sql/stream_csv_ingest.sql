SELECT export_id, row_id, call_type, neighborhood, call_day AS incident_date, delay AS response_delayed_in_secs
FROM timed_exports
