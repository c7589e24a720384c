-- Each model row's 7 features divided by their Euclidean norm (0 for an all-zero row).
WITH m AS (
    SELECT *, sqrt(conductivity * conductivity + l1 * l1 + l2 * l2 + l3 * l3 + l4 * l4 + l5 * l5 + l6 * l6) AS norm
    FROM @model_rows@ AS x
)
SELECT probe_id, ts, c."column", c.value, CASE WHEN norm = 0 THEN 0 ELSE c.value / norm END AS normalized
FROM m, LATERAL (VALUES
    ('conductivity', conductivity), ('conductivity_lag_1_start_1', l1), ('conductivity_lag_2_start_1', l2),
    ('conductivity_lag_3_start_1', l3), ('conductivity_lag_4_start_1', l4), ('conductivity_lag_5_start_1', l5),
    ('conductivity_lag_6_start_1', l6)) AS c("column", value)
