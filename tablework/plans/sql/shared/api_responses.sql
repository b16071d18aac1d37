-- The last record of each response, with its two main times parsed.
SELECT row_id, record, times[1] AS received_at, times[2] AS on_scene_at
FROM (
    SELECT *, record ->> 'row_id' AS row_id,
        [try_strptime(regexp_extract(t, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}$'), '%Y-%m-%dT%H:%M:%S.%g')
         FOR t IN [record ->> 'received_dttm', record ->> 'on_scene_dttm']] AS times
    FROM api_records
)
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY page_offset DESC, place DESC) = 1
