-- Manifest of segments: first and last time, rows, steps (rows - 1) and a name from dates and rows.
SELECT probe_id, segment_id, min(ts) AS subset_start, max(ts) AS subset_end, count(*) - 1 AS measurements,
       count(*) AS n_rows,
       strftime(min(ts), '%Y-%m-%d') || '_' || strftime(max(ts), '%Y-%m-%d') || '_' || CAST(count(*) AS VARCHAR) AS name
FROM @segment_probe_series@ AS s GROUP BY probe_id, segment_id
