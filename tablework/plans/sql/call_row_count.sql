SELECT count(*) AS n_rows FROM fire_calls
