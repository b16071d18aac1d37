SELECT export_id, n_lines, strlen(content) AS n_bytes, sha256(content) AS sha256
FROM (
    SELECT export_id, count(*) AS n_lines, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
    FROM call_csv_lines
    GROUP BY export_id
)
