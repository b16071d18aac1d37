WITH features AS (
    SELECT * FROM dataset_variables WHERE var_role = 'Feature' AND var_type IN ('Continuous', 'Integer')
), measured AS (
    SELECT a.dataset_id, a.var_position AS position_a, b.var_position AS position_b, count(*) AS n_pairs,
        CASE WHEN count(DISTINCT a.number) > 1 AND count(DISTINCT b.number) > 1 THEN corr(a.number, b.number) END AS correlation
    FROM dataset_cells a JOIN dataset_cells b ON a.record_id = b.record_id AND a.var_position < b.var_position
    WHERE a.number IS NOT NULL AND b.number IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT a.dataset_id, a.var_position AS position_a, b.var_position AS position_b, coalesce(n_pairs, 0) AS n_pairs, correlation
FROM features a JOIN features b ON a.dataset_id = b.dataset_id AND a.var_position < b.var_position
LEFT JOIN measured m ON m.dataset_id = a.dataset_id AND m.position_a = a.var_position AND m.position_b = b.var_position
