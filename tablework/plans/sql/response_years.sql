SELECT row_id, year(call_day)::INTEGER AS call_year FROM timed_calls
