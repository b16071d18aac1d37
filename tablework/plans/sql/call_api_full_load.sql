SELECT row_id,
    try_cast(regexp_extract(record ->> 'call_number', '^[+-]?\d+$') AS BIGINT) AS call_number,
    record ->> 'call_type' AS call_type,
    try_cast(regexp_extract(record ->> 'zipcode', '^[+-]?\d+$') AS INTEGER) AS zipcode,
    received_at, on_scene_at,
    date_diff('second', date_trunc('second', received_at), date_trunc('second', on_scene_at)) AS response_delayed_in_secs,
    try_cast(record ->> '$.case_location.coordinates[0]' AS DOUBLE) AS longitude,
    try_cast(record ->> '$.case_location.coordinates[1]' AS DOUBLE) AS latitude
FROM api_responses
