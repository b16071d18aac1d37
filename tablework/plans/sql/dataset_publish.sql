SELECT dataset_id, var_position,
       CASE var_type WHEN 'Integer' THEN 'bigint' WHEN 'Continuous' THEN 'double' ELSE 'string' END AS data_type,
       count(record_id) AS n_records,
       count(*) FILTER (CASE var_type
           WHEN 'Integer' THEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
           WHEN 'Continuous' THEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')
           ELSE text NOT IN ('', '?') END) AS n_values
FROM (
    SELECT *, cells[var_position] AS text
    FROM dataset_variables SEMI JOIN dataset_catalog USING (dataset_id) LEFT JOIN dataset_records USING (dataset_id)
)
GROUP BY ALL
