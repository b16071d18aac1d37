WITH lines AS (
    SELECT *, row(
        call_number, unit_id, incident_number, call_type, call_date, watch_date, received_dttm, entry_dttm,
        dispatch_dttm, response_dttm, on_scene_dttm, transport_dttm, hospital_dttm, call_final_disposition,
        available_dttm, address, city, zipcode, battalion, station_area, box, original_priority, priority,
        final_priority, als_unit, call_type_group, num_alarms, unit_type, unit_sequence_in_call_dispatch,
        fire_prevention_district, supervisor_district, neighborhood, row_id, case_location,
        analysis_neighborhoods
    ) AS content
    FROM export_rows
    WHERE reason IS NULL
), flagged AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY row_id ORDER BY exported_at, export_id, line_no) AS opens
    FROM lines
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY row_id ORDER BY exported_at, export_id, line_no)::INTEGER AS version_no
    FROM flagged
)
SELECT row_id, version_no, min(exported_at) AS valid_from,
    lead(min(exported_at)) OVER (PARTITION BY row_id ORDER BY version_no) AS valid_to,
    count(*) AS n_lines, call_final_disposition, on_scene_dttm, available_dttm
FROM numbered
GROUP BY row_id, version_no, call_final_disposition, on_scene_dttm, available_dttm
