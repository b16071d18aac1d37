SELECT call_number, count(DISTINCT unit_id) AS n_units, min(received) AS received_at, min(on_scene) AS first_on_scene_at,
    min(unit_id) FILTER (on_scene = earliest) AS first_unit_id,
    date_diff('second', min(received), min(on_scene)) AS first_delay_secs
FROM (SELECT *, min(on_scene) OVER (PARTITION BY call_number) AS earliest FROM timed_calls WHERE call_number IS NOT NULL)
GROUP BY call_number
