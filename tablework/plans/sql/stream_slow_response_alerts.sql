SELECT DISTINCT row_id, delay AS response_delayed_in_secs FROM timed_calls WHERE row_id IS NOT NULL AND delay > 300
