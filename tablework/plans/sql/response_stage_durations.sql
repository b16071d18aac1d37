SELECT unit_type, stage, count(*) FILTER (secs >= 0) AS n_valid, count(*) FILTER (secs < 0) AS n_negative,
    avg(secs) FILTER (secs >= 0) AS avg_secs, max(secs) FILTER (secs >= 0) AS max_secs
FROM (
    SELECT unit_type, unnest(['intake', 'queue', 'turnout', 'travel', 'transport']) AS stage,
        date_diff('second', unnest([received, entry, dispatch, response, transport]),
                            unnest([entry, dispatch, response, on_scene, hospital])) AS secs
    FROM timed_calls
)
WHERE secs IS NOT NULL
GROUP BY unit_type, stage
