SELECT unit_id AS x, count(*) AS y FROM fire_calls WHERE unit_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
