-- Every data line of the exports, split and converted, with the reason for which it is unsound, if any.
SELECT * EXCLUDE (f),
    CASE WHEN n_fields < 35 THEN 'too_few_fields' WHEN n_fields > 35 THEN 'too_many_fields'
         WHEN bad_column IS NOT NULL THEN 'bad_value' WHEN row_id IS NULL THEN 'no_row_id' END AS reason
FROM (
    SELECT export_id, line_no, exported_at, line_text, f, len(f)::INTEGER AS n_fields,
        try_cast(regexp_extract(f[1], '^[+-]?\d+$') AS BIGINT) AS call_number,
        f[2] AS unit_id,
        try_cast(regexp_extract(f[3], '^[+-]?\d+$') AS BIGINT) AS incident_number,
        f[4] AS call_type,
        f[5] AS call_date,
        f[6] AS watch_date,
        f[7] AS received_dttm,
        f[8] AS entry_dttm,
        f[9] AS dispatch_dttm,
        f[10] AS response_dttm,
        f[11] AS on_scene_dttm,
        f[12] AS transport_dttm,
        f[13] AS hospital_dttm,
        f[14] AS call_final_disposition,
        f[15] AS available_dttm,
        f[16] AS address,
        f[17] AS city,
        try_cast(regexp_extract(f[18], '^[+-]?\d+$') AS INTEGER) AS zipcode,
        f[19] AS battalion,
        f[20] AS station_area,
        f[21] AS box,
        f[22] AS original_priority,
        f[23] AS priority,
        try_cast(regexp_extract(f[24], '^[+-]?\d+$') AS INTEGER) AS final_priority,
        CASE lower(f[25]) WHEN 'true' THEN true WHEN 'false' THEN false END AS als_unit,
        f[26] AS call_type_group,
        try_cast(regexp_extract(f[27], '^[+-]?\d+$') AS INTEGER) AS num_alarms,
        f[28] AS unit_type,
        try_cast(regexp_extract(f[29], '^[+-]?\d+$') AS INTEGER) AS unit_sequence_in_call_dispatch,
        f[30] AS fire_prevention_district,
        f[31] AS supervisor_district,
        f[32] AS neighborhood,
        f[33] AS row_id,
        f[34] AS case_location,
        f[35] AS analysis_neighborhoods,
        CASE
            WHEN f[1] IS NOT NULL AND call_number IS NULL THEN 'call_number'
            WHEN f[3] IS NOT NULL AND incident_number IS NULL THEN 'incident_number'
            WHEN f[18] IS NOT NULL AND zipcode IS NULL THEN 'zipcode'
            WHEN f[24] IS NOT NULL AND final_priority IS NULL THEN 'final_priority'
            WHEN f[25] IS NOT NULL AND als_unit IS NULL THEN 'als_unit'
            WHEN f[27] IS NOT NULL AND num_alarms IS NULL THEN 'num_alarms'
            WHEN f[29] IS NOT NULL AND unit_sequence_in_call_dispatch IS NULL THEN 'unit_sequence_in_call_dispatch'
        END AS bad_column
    FROM (
        SELECT *, [
            nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
        ] AS f
        FROM call_csv_lines
        WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    )
)
