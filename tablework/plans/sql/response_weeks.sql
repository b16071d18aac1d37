SELECT row_id, week(call_day)::INTEGER AS call_week FROM timed_calls
