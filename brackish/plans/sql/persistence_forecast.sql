-- No-change forecasts: the origin's conductivity at horizons 1 to 6, once per split a row is in.
WITH m AS (SELECT * FROM @model_rows@ AS x), s AS (
    SELECT m.*, 'train' AS split FROM m WHERE in_train
    UNION ALL
    SELECT m.*, 'test' AS split FROM m WHERE in_test
)
SELECT probe_id, split, ts AS origin_ts, h.horizon,
       CASE h.horizon WHEN 1 THEN t1 WHEN 2 THEN t2 WHEN 3 THEN t3 WHEN 4 THEN t4 WHEN 5 THEN t5 ELSE t6 END AS target_ts,
       conductivity AS yhat,
       CASE h.horizon WHEN 1 THEN y1 WHEN 2 THEN y2 WHEN 3 THEN y3 WHEN 4 THEN y4 WHEN 5 THEN y5 ELSE y6 END AS y
FROM s CROSS JOIN (SELECT CAST(unnest(range(1, 7)) AS INTEGER) AS horizon) h
