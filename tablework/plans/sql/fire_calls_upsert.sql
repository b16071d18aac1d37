SELECT *, 'kept' AS merge_action
FROM fire_calls c
WHERE NOT EXISTS (SELECT 1 FROM latest_lines l WHERE l.row_id = c.row_id)
UNION ALL
SELECT * EXCLUDE (export_id, line_no, exported_at, line_text, n_fields, bad_column, reason, n_lines),
    CASE WHEN row_id IN (SELECT row_id FROM fire_calls) THEN 'updated' ELSE 'inserted' END
FROM latest_lines
