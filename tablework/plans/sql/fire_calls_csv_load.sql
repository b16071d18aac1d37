SELECT * EXCLUDE (export_id, line_no, exported_at, line_text, n_fields, bad_column, reason) FROM export_rows
