-- Each unit's busy intervals, merged where they overlap or touch.
SELECT unit_id, min(dispatch) AS opened, max(available) AS closed, count(*) AS n_intervals
FROM (
    SELECT *, count(*) FILTER (reach IS NULL OR reach < dispatch) OVER (PARTITION BY unit_id ORDER BY dispatch, available) AS spell
    FROM (
        SELECT *, max(available) OVER (
            PARTITION BY unit_id ORDER BY dispatch, available ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS reach
        FROM (SELECT DISTINCT unit_id, dispatch, available FROM timed_calls WHERE unit_id IS NOT NULL AND dispatch < available)
    )
)
GROUP BY unit_id, spell
