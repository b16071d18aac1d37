SELECT column_name, coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS n_null, count(text) AS n_distinct,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
FROM (
    SELECT column_name, text, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fire_calls) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
GROUP BY column_name
