SELECT a.row_id, count(c.row_id) AS n_table_rows,
    CASE WHEN count(c.row_id) = 0 THEN 'missing'
         WHEN bool_or(c.call_type IS NOT DISTINCT FROM (record ->> 'call_type')
                      AND c.call_final_disposition IS NOT DISTINCT FROM (record ->> 'call_final_disposition')
                      AND c.on_scene IS NOT DISTINCT FROM a.on_scene_at) THEN 'same'
         ELSE 'differs' END AS verdict
FROM api_responses a LEFT JOIN timed_calls c ON a.row_id = c.row_id
GROUP BY a.row_id
