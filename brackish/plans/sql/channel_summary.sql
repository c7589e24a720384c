-- Per probe and channel over non-NULL clean values: count, mean, sample std, min, quartiles, max.
WITH c AS (SELECT * FROM @clean_probe_series@ AS x), l AS (
    SELECT probe_id, 'temperature' AS channel, temperature AS value FROM c
    UNION ALL
    SELECT probe_id, 'conductivity', conductivity FROM c
)
SELECT probe_id, channel, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM l GROUP BY probe_id, channel
