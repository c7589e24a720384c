-- First and last time of each probe's train and test parts.
SELECT probe_id, min(ts) FILTER (WHERE in_train) AS train_start, max(ts) FILTER (WHERE in_train) AS train_end,
       min(ts) FILTER (WHERE in_test) AS test_start, max(ts) FILTER (WHERE in_test) AS test_end
FROM @model_rows@ AS m GROUP BY probe_id
