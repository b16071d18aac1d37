WITH counts AS (
    SELECT call_type, year(call_day)::INTEGER AS call_year, count(*) AS n_calls
    FROM timed_calls
    WHERE call_day IS NOT NULL AND call_type IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, c.n_calls / sum(c.n_calls) OVER (PARTITION BY c.call_year) AS share_of_year,
    coalesce(p.n_calls, 0) AS prev_n_calls, c.n_calls / p.n_calls AS growth_ratio
FROM counts c LEFT JOIN counts p ON p.call_type = c.call_type AND p.call_year = c.call_year - 1
