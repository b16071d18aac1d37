SELECT unit_id, count(*) AS n_responses FROM fire_calls WHERE unit_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
