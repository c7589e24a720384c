-- First- and second-order conductivity differences at lags 1 and 6 within each segment.
SELECT probe_id, ts,
       conductivity - lag(conductivity, 1) OVER w AS conductivity_diff_order_1_lag_1,
       (conductivity - lag(conductivity, 1) OVER w) - (lag(conductivity, 1) OVER w - lag(conductivity, 2) OVER w)
           AS conductivity_diff_order_2_lag_1,
       conductivity - lag(conductivity, 6) OVER w AS conductivity_diff_order_1_lag_6,
       (conductivity - lag(conductivity, 6) OVER w) - (lag(conductivity, 1) OVER w - lag(conductivity, 7) OVER w)
           AS conductivity_diff_order_2_lag_6
FROM @segment_probe_series@ AS s
WINDOW w AS (PARTITION BY probe_id, segment_id ORDER BY ts)
