SELECT *, rank() OVER (PARTITION BY iso_year ORDER BY n_calls DESC)::INTEGER AS rank_in_year
FROM (
    SELECT isoyear(call_day)::INTEGER AS iso_year, week(call_day)::INTEGER AS iso_week,
        date_trunc('week', call_day)::DATE AS week_start, count(*) AS n_calls
    FROM timed_calls
    WHERE call_day IS NOT NULL
    GROUP BY ALL
)
