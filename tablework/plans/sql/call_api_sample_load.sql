SELECT page_offset, place, record ->> 'row_id' AS row_id, record ->> 'call_type' AS call_type,
    record ->> 'received_dttm' AS received_dttm, record ->> 'on_scene_dttm' AS on_scene_dttm, record ->> 'zipcode' AS zipcode
FROM api_records
ORDER BY page_offset, place
LIMIT 2000
