SELECT cell_x, cell_y, count(*) AS n_responses, count(DISTINCT call_number) AS n_calls,
    avg(delay) FILTER (delay > 0) AS avg_delay_secs
FROM located_calls
GROUP BY cell_x, cell_y
