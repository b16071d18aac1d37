SELECT (slot // 24 + 1)::INTEGER AS weekday, (slot % 24)::INTEGER AS hour_of_day, count(received) AS n_responses,
    count(DISTINCT call_number) AS n_calls, avg(delay) FILTER (delay > 0) AS avg_delay_secs
FROM range(168) slots(slot) LEFT JOIN timed_calls ON slot = (isodow(received) - 1) * 24 + hour(received)
GROUP BY slot
