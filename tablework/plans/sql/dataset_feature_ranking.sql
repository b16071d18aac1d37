WITH variables AS (
    SELECT * FROM dataset_variables SEMI JOIN dataset_catalog USING (dataset_id)
), cells AS (
    SELECT dataset_id, record_id, var_position, var_role, cells[var_position] AS text,
           coalesce(var_type IN ('Continuous', 'Integer'), false) AS is_numeric
    FROM dataset_records JOIN variables USING (dataset_id)
    WHERE text NOT IN ('', '?') AND (NOT is_numeric OR regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?'))
), levels AS (
    SELECT *, CASE WHEN NOT is_numeric THEN text ELSE (
        10 * (rank() OVER (own ORDER BY try_cast(text AS DOUBLE)) - 1) // count(*) OVER own
    )::VARCHAR END AS level
    FROM cells WINDOW own AS (PARTITION BY dataset_id, var_position)
), joint AS (
    SELECT dataset_id, t.var_position AS target_position, f.var_position AS feature_position,
           t.level AS y, f.level AS x, count(*) AS n
    FROM levels t JOIN levels f USING (dataset_id, record_id)
    WHERE t.var_role = 'Target' AND f.var_role = 'Feature' GROUP BY ALL
), margins AS (
    SELECT *, sum(n) OVER (PARTITION BY dataset_id, target_position, feature_position) AS total,
           sum(n) OVER (PARTITION BY dataset_id, target_position, feature_position, x) AS n_x,
           sum(n) OVER (PARTITION BY dataset_id, target_position, feature_position, y) AS n_y
    FROM joint
), pairs AS (
    SELECT dataset_id, t.var_position AS target_position, f.var_position AS feature_position, f.var_name
    FROM variables t JOIN variables f USING (dataset_id) WHERE t.var_role = 'Target' AND f.var_role = 'Feature'
), scored AS (
    SELECT pairs.*, coalesce(sum(n), 0)::BIGINT AS n_pairs,
           round(coalesce(sum(n / total * log2(n * total / (n_x * n_y))), 0), 6) AS information_bits
    FROM pairs LEFT JOIN margins USING (dataset_id, target_position, feature_position) GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY dataset_id, target_position ORDER BY information_bits DESC))::INTEGER AS feature_rank
FROM scored
