SELECT neighborhood, avg(delay) AS avg_delay_secs
FROM timed_calls
WHERE year(call_day) = 2018 AND delay > 0 AND neighborhood IS NOT NULL
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 20
