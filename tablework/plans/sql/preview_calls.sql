SELECT * FROM fire_calls ORDER BY row_id NULLS LAST, COLUMNS(*) NULLS LAST LIMIT 20
