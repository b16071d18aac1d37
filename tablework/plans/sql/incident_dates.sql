SELECT row_id, call_day AS incident_date FROM timed_calls
