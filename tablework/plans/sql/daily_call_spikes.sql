SELECT *, coalesce(n_calls > 2 * trailing_mean, false) AS is_spike
FROM (
    SELECT *, CASE WHEN call_day - min(call_day) OVER () >= 28 THEN coalesce(sum(n_calls) OVER (
        ORDER BY call_day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0) / 28 END AS trailing_mean
    FROM (
        SELECT call_day::DATE AS call_day, count(DISTINCT call_number) AS n_calls
        FROM timed_calls
        WHERE call_day IS NOT NULL AND call_number IS NOT NULL
        GROUP BY 1
    )
)
