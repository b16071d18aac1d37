SELECT column_name, count(*) - count(written) AS n_null, count(written) - count(parsed) AS n_unreadable,
    count(parsed) AS n_readable, min(parsed) AS earliest, max(parsed) AS latest
FROM (
    SELECT
        unnest([
            'call_date', 'watch_date', 'received_dttm', 'entry_dttm', 'dispatch_dttm', 'response_dttm',
            'on_scene_dttm', 'transport_dttm', 'hospital_dttm', 'available_dttm'
        ]) AS column_name,
        unnest([
            call_date, watch_date, received_dttm, entry_dttm, dispatch_dttm, response_dttm, on_scene_dttm,
            transport_dttm, hospital_dttm, available_dttm
        ]) AS written,
        unnest(days || times) AS parsed
    FROM timed_calls
)
GROUP BY column_name
