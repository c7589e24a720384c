-- Conductivity deciles per probe and calendar month, pooled over years.
SELECT probe_id, CAST(month(ts) AS INTEGER) AS month, strftime(min(ts), '%b') AS month_label, count(*) AS n,
       quantile_cont(conductivity, 0.1) AS p10, quantile_cont(conductivity, 0.2) AS p20,
       quantile_cont(conductivity, 0.3) AS p30, quantile_cont(conductivity, 0.4) AS p40,
       quantile_cont(conductivity, 0.5) AS p50, quantile_cont(conductivity, 0.6) AS p60,
       quantile_cont(conductivity, 0.7) AS p70, quantile_cont(conductivity, 0.8) AS p80,
       quantile_cont(conductivity, 0.9) AS p90
FROM @clean_probe_series@ AS c WHERE conductivity IS NOT NULL GROUP BY probe_id, month(ts)
