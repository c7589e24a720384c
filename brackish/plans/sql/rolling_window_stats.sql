-- Shifted rolling statistics over 6 rows ending 0 or 6 rows back, NULL unless all 6 rows are present.
SELECT probe_id, ts,
       CASE WHEN count(conductivity) OVER w0 = 6 THEN avg(conductivity) OVER w0 END AS conductivity_shifted_0_roll_6_func_mean,
       CASE WHEN count(conductivity) OVER w0 = 6 THEN min(conductivity) OVER w0 END AS conductivity_shifted_0_roll_6_func_min,
       CASE WHEN count(conductivity) OVER w0 = 6 THEN max(conductivity) OVER w0 END AS conductivity_shifted_0_roll_6_func_max,
       CASE WHEN count(conductivity) OVER w0 = 6 THEN sum(conductivity) OVER w0 END AS conductivity_shifted_0_roll_6_func_sum,
       CASE WHEN count(conductivity) OVER w0 = 6 THEN stddev_samp(conductivity) OVER w0 END AS conductivity_shifted_0_roll_6_func_std,
       CASE WHEN count(conductivity) OVER w0 = 6 THEN median(conductivity) OVER w0 END AS conductivity_shifted_0_roll_6_func_median,
       CASE WHEN count(conductivity) OVER w0 = 6 THEN (max(conductivity) OVER w0 - min(conductivity) OVER w0) END AS conductivity_shifted_0_roll_6_func_range,
       CASE WHEN count(conductivity) OVER w6 = 6 THEN avg(conductivity) OVER w6 END AS conductivity_shifted_6_roll_6_func_mean,
       CASE WHEN count(conductivity) OVER w6 = 6 THEN min(conductivity) OVER w6 END AS conductivity_shifted_6_roll_6_func_min,
       CASE WHEN count(conductivity) OVER w6 = 6 THEN max(conductivity) OVER w6 END AS conductivity_shifted_6_roll_6_func_max,
       CASE WHEN count(conductivity) OVER w6 = 6 THEN sum(conductivity) OVER w6 END AS conductivity_shifted_6_roll_6_func_sum,
       CASE WHEN count(conductivity) OVER w6 = 6 THEN stddev_samp(conductivity) OVER w6 END AS conductivity_shifted_6_roll_6_func_std,
       CASE WHEN count(conductivity) OVER w6 = 6 THEN median(conductivity) OVER w6 END AS conductivity_shifted_6_roll_6_func_median,
       CASE WHEN count(conductivity) OVER w6 = 6 THEN (max(conductivity) OVER w6 - min(conductivity) OVER w6) END AS conductivity_shifted_6_roll_6_func_range
FROM @segment_probe_series@ AS s
WINDOW w0 AS (PARTITION BY probe_id, segment_id ORDER BY ts ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
       w6 AS (PARTITION BY probe_id, segment_id ORDER BY ts ROWS BETWEEN 11 PRECEDING AND 6 PRECEDING)
