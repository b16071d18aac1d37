-- One row per record and variable, with the cell as text (null if missing) and as a number.
SELECT *, CASE WHEN var_type IN ('Continuous', 'Integer') AND regexp_full_match(cell, '[+-]?\d+(\.\d+)?')
               THEN try_cast(cell AS DOUBLE) END AS number
FROM (
    SELECT record_id, v.*, nullif(nullif(CASE WHEN var_position > 0 THEN cells[var_position] END, ''), '?') AS cell
    FROM dataset_records JOIN dataset_variables v USING (dataset_id)
)
