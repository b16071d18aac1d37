SELECT export_id, line_no, line_text
FROM call_csv_lines
QUALIFY row_number() OVER (PARTITION BY export_id ORDER BY line_no) <= 10
