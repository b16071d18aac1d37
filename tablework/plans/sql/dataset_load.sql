SELECT record_id, var_position, var_name, var_role, cell AS text_value, number AS number_value
FROM dataset_cells
WHERE dataset_id = 53 AND var_role IN ('Feature', 'Target')
