WITH gaps AS (
    SELECT address, received, date_diff('second', lag(received) OVER (PARTITION BY address ORDER BY received), received) AS gap
    FROM timed_calls
    WHERE address IS NOT NULL AND received IS NOT NULL
)
SELECT address, min(received) AS first_received, max(received) AS last_received, count(*) AS n_responses
FROM (SELECT *, count(*) FILTER (gap > 3600) OVER (PARTITION BY address ORDER BY received) AS episode FROM gaps)
GROUP BY address, episode
