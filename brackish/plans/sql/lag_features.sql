-- Conductivity 1 to 6 rows back within each segment.
SELECT probe_id, ts,
       lag(conductivity, 1) OVER w AS conductivity_lag_1_start_1, lag(conductivity, 2) OVER w AS conductivity_lag_2_start_1,
       lag(conductivity, 3) OVER w AS conductivity_lag_3_start_1, lag(conductivity, 4) OVER w AS conductivity_lag_4_start_1,
       lag(conductivity, 5) OVER w AS conductivity_lag_5_start_1, lag(conductivity, 6) OVER w AS conductivity_lag_6_start_1
FROM @segment_probe_series@ AS s
WINDOW w AS (PARTITION BY probe_id, segment_id ORDER BY ts)
