SELECT count(DISTINCT call_number) AS n_calls FROM fire_calls
