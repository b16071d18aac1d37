SELECT year(call_day)::INTEGER AS call_year, neighborhood, count(*) AS n_responses,
    count(*) FILTER (delay > 300) AS n_slow,
    avg(delay) FILTER (delay > 0) AS avg_delay_secs, max(delay) FILTER (delay > 0) AS max_delay_secs
FROM (
    SELECT call_day, neighborhood, delay FROM timed_calls c
    WHERE NOT EXISTS (SELECT 1 FROM latest_lines l WHERE l.row_id = c.row_id)
    UNION ALL
    SELECT call_day, neighborhood, delay FROM timed_exports SEMI JOIN latest_lines USING (export_id, line_no)
)
GROUP BY ALL
