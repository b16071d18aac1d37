WITH steps AS (
    SELECT opened AS moment, 1 AS step FROM busy_spells
    UNION ALL SELECT closed, -1 FROM busy_spells
    UNION ALL SELECT unnest(generate_series(date_trunc('day', min(opened)), max(closed), INTERVAL 1 DAY)), 0 FROM busy_spells
), levels AS (
    SELECT moment, sum(sum(step)) OVER (ORDER BY moment)::BIGINT AS level FROM steps GROUP BY moment
)
SELECT moment::DATE AS busy_day, max(level) AS peak_units, first(moment ORDER BY level DESC, moment) AS peak_at
FROM levels
WHERE level > 0
GROUP BY 1
