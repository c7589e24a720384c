-- Features and targets standardised per probe with the train mean and population std (1 if 0).
WITH m AS (SELECT * FROM @model_rows@ AS x), l AS (
    SELECT probe_id, ts, in_train, c."column", c.value FROM m, LATERAL (VALUES
        ('conductivity', conductivity), ('conductivity_lag_1_start_1', l1), ('conductivity_lag_2_start_1', l2),
        ('conductivity_lag_3_start_1', l3), ('conductivity_lag_4_start_1', l4), ('conductivity_lag_5_start_1', l5),
        ('conductivity_lag_6_start_1', l6), ('conductivity_(t+1)', y1), ('conductivity_(t+2)', y2),
        ('conductivity_(t+3)', y3), ('conductivity_(t+4)', y4), ('conductivity_(t+5)', y5), ('conductivity_(t+6)', y6)
    ) AS c("column", value)
), st AS (
    SELECT probe_id, "column", avg(value) AS mu, stddev_pop(value) AS sd FROM l WHERE in_train GROUP BY 1, 2
)
SELECT l.probe_id, l.ts, l.column, l.value,
       (l.value - st.mu) / CASE WHEN st.sd = 0 THEN 1 ELSE st.sd END AS scaled
FROM l JOIN st USING (probe_id, "column")
