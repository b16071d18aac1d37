SELECT ['battalion', 'year', NULL, 'total'][grouping(call_year, battalion) + 1] AS scope, call_year, battalion,
    count(*) AS n_responses, count(*) FILTER (delay > 300) AS n_slow, n_slow / n_responses AS slow_share
FROM (SELECT year(call_day)::INTEGER AS call_year, battalion, delay FROM timed_calls WHERE call_day IS NOT NULL AND delay > 0)
GROUP BY ROLLUP (call_year, battalion)
HAVING count(*) > 0
