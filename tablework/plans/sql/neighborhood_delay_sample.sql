SELECT neighborhood, delay AS response_delayed_in_secs
FROM timed_calls
WHERE year(call_day) = 2023
ORDER BY row_id NULLS LAST, neighborhood NULLS FIRST, delay NULLS FIRST
LIMIT 20
