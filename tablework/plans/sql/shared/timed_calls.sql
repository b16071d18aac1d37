-- The call log with its ten dates and times parsed, and the delay.
SELECT *, date_diff('second', received, on_scene) AS delay
FROM (
    SELECT *,
        days[1] AS call_day, days[2] AS watch_day,
        times[1] AS received, times[2] AS entry, times[3] AS dispatch, times[4] AS response,
        times[5] AS on_scene, times[6] AS transport, times[7] AS hospital, times[8] AS available
    FROM (
        SELECT *,
            [try_strptime(regexp_extract(t, '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y')
             FOR t IN [call_date, watch_date]] AS days,
            [try_strptime(
                regexp_extract(upper(t), '^\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M$'),
                '%m/%d/%Y %I:%M:%S %p')
             FOR t IN [received_dttm, entry_dttm, dispatch_dttm, response_dttm,
                       on_scene_dttm, transport_dttm, hospital_dttm, available_dttm]] AS times
        FROM fire_calls
    )
)
