SELECT dataset_id, dataset_name, subject_area, task, year_created,
    (SELECT count(*) FROM dataset_records WHERE dataset_id = c.dataset_id) AS n_records,
    (SELECT count(*) FROM dataset_variables WHERE dataset_id = c.dataset_id) AS n_variables,
    (SELECT count(*) FROM dataset_variables WHERE dataset_id = c.dataset_id AND var_role = 'Feature') AS n_features,
    (SELECT count(*) FROM dataset_variables WHERE dataset_id = c.dataset_id AND var_role = 'Target') AS n_targets,
    (SELECT count(DISTINCT record_id) FROM dataset_cells WHERE dataset_id = c.dataset_id AND cell IS NULL) AS n_incomplete
FROM dataset_catalog c
