SELECT date_trunc('hour', received) AS hour_start, call_type, count(*) AS n_responses,
    count(*) FILTER (delay > 300) AS n_slow
FROM timed_calls
WHERE received IS NOT NULL AND call_type IS NOT NULL
GROUP BY 1, 2
