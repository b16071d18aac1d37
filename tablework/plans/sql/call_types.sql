SELECT DISTINCT call_type FROM fire_calls WHERE call_type IS NOT NULL
