SELECT COLUMNS(*)::VARCHAR FROM dataset_variables WHERE dataset_id = 53
