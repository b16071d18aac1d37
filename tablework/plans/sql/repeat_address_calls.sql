SELECT *,
    count(*) OVER (earlier RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS n_prior_calls,
    date_diff('second', max(received_at) OVER (earlier RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING),
              received_at) AS secs_since_previous
FROM (
    SELECT call_number, upper(trim(regexp_replace(address, ' +', ' ', 'g'), ' ')) AS address_key, min(received) AS received_at
    FROM timed_calls
    WHERE call_number IS NOT NULL AND address_key <> '' AND received IS NOT NULL
    GROUP BY 1, 2
)
WINDOW earlier AS (PARTITION BY address_key ORDER BY received_at)
