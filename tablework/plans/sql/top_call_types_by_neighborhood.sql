SELECT neighborhood, row_number() OVER (PARTITION BY neighborhood ORDER BY count(*) DESC, call_type)::INTEGER AS type_rank,
    call_type, count(*) AS n_calls, count(*) / sum(count(*)) OVER (PARTITION BY neighborhood) AS share
FROM fire_calls
WHERE neighborhood IS NOT NULL AND call_type IS NOT NULL
GROUP BY neighborhood, call_type
QUALIFY type_rank <= 3
