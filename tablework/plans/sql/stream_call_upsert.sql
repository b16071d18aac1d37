SELECT row_id, export_id, line_no, exported_at, call_final_disposition, on_scene_dttm, available_dttm, n_lines
FROM latest_lines
