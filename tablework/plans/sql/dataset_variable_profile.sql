SELECT v.dataset_id, v.var_position, v.var_name, count(cell) AS n_present, count(record_id) - count(cell) AS n_missing,
    count(DISTINCT cell) AS n_distinct, v.missing_values = (n_missing > 0) AS claim_holds,
    CASE WHEN v.var_type IN ('Continuous', 'Integer') THEN count(cell) - count(number) END AS n_not_number,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM dataset_variables v LEFT JOIN dataset_cells USING (dataset_id, var_position)
GROUP BY v.dataset_id, v.var_position, v.var_name, v.var_type, v.missing_values
