SELECT count(DISTINCT call_type) AS n_call_types FROM fire_calls
