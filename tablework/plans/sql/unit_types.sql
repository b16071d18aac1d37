SELECT DISTINCT unit_type FROM fire_calls
