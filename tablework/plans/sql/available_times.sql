SELECT row_id, available AS available_dt_ts FROM timed_calls
