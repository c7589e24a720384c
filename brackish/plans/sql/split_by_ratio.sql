-- Chronological 80/20 split of each probe's model rows.
SELECT probe_id, ts, in_train, in_test FROM @model_rows@ AS m
