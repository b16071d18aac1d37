SELECT export_id, line_no, reason, n_fields, CASE reason WHEN 'bad_value' THEN bad_column END AS bad_column, line_text
FROM export_rows
WHERE reason IS NOT NULL
