SELECT call_year, neighborhood, n AS n_responses, delays[(n * 50 + 99) // 100] AS p50_secs,
    delays[(n * 90 + 99) // 100] AS p90_secs, delays[(n * 99 + 99) // 100] AS p99_secs
FROM (
    SELECT year(call_day)::INTEGER AS call_year, neighborhood, count(*) AS n, list(delay ORDER BY delay) AS delays
    FROM timed_calls
    WHERE call_day IS NOT NULL AND delay > 0 AND neighborhood IS NOT NULL
    GROUP BY 1, 2
)
