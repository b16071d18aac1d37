SELECT call_type, count(*) AS n_calls FROM fire_calls WHERE call_type IS NOT NULL GROUP BY 1
