SELECT column_name, count(record ->> column_name) AS n_filled, (SELECT count(*) FROM api_records) - n_filled AS n_null
FROM (SELECT record, unnest(json_keys(record)) AS column_name FROM api_records)
GROUP BY column_name
