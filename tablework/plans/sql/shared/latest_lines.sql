-- The latest sound line of each response, with the number of its sound lines.
SELECT *, count(*) OVER (PARTITION BY row_id) AS n_lines
FROM export_rows
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY exported_at DESC, export_id DESC, line_no DESC) = 1
