SELECT window_start, battalion, count(*) AS n_responses, avg(delay) AS avg_delay_secs, max(delay) AS max_delay_secs
FROM (
    SELECT date_trunc('day', received)::TIMESTAMP - to_days(unnest([0, 1, 2, 3, 4, 5, 6])) AS window_start, battalion, delay
    FROM timed_calls
    WHERE delay > 0 AND battalion IS NOT NULL
)
GROUP BY 1, 2
