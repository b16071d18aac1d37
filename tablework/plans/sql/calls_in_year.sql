SELECT row_id, call_date, neighborhood FROM timed_calls WHERE year(call_day) = 2023
