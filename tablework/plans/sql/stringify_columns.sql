SELECT COLUMNS(*)::VARCHAR
FROM (
    SELECT * REPLACE (CASE WHEN NOT isnan(unit_price) THEN replace(unit_price::VARCHAR, 'inf', 'Infinity') END AS unit_price)
    FROM retail_lines
)
