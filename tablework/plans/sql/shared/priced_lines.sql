-- The invoice lines with their amount.
SELECT *, CASE WHEN isfinite(unit_price) THEN quantity * unit_price END AS amount FROM retail_lines
