SELECT call_type AS x, count(*) AS y FROM fire_calls WHERE call_type IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
