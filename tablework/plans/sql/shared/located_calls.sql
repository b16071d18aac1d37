-- The rows with a usable location, and their grid cell.
SELECT *, floor(x * 500)::INTEGER AS cell_x, floor(y * 500)::INTEGER AS cell_y
FROM (
    SELECT *,
        try_cast(regexp_extract(case_location, '\((\S+) ', 1) AS DECIMAL(28, 20)) AS x,
        try_cast(regexp_extract(case_location, ' (\S+)\)', 1) AS DECIMAL(28, 20)) AS y
    FROM timed_calls
    WHERE regexp_full_match(case_location, 'POINT \([+-]?\d+(\.\d+)? [+-]?\d+(\.\d+)?\)')
)
WHERE abs(x) <= 180 AND abs(y) <= 90 AND NOT (x = 0 AND y = 0)
