SELECT date_trunc('week', call_day)::DATE AS week_start, count(*) AS n_calls
FROM timed_calls
WHERE call_day IS NOT NULL
GROUP BY 1
ORDER BY 2 DESC, 1
