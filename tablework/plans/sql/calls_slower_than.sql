SELECT row_id, delay AS response_delayed_in_secs FROM timed_calls WHERE delay > 300
