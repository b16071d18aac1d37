SELECT week(call_day)::INTEGER AS call_week, count(*) AS n_calls
FROM timed_calls
WHERE year(call_day) = 2023
GROUP BY 1
ORDER BY 2 DESC, 1
