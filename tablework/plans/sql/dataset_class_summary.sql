WITH labels AS (
    SELECT record_id, first(cell ORDER BY var_position) AS class_label FROM dataset_cells WHERE var_role = 'Target' GROUP BY 1
)
SELECT dataset_id, class_label, var_position, var_name, count(*) AS n_values, avg(number) AS mean_value,
    stddev_samp(number) AS stddev_value
FROM dataset_cells JOIN labels USING (record_id) JOIN dataset_catalog USING (dataset_id)
WHERE task = 'Classification' AND var_role = 'Feature' AND number IS NOT NULL AND class_label IS NOT NULL
GROUP BY 1, 2, 3, 4
