-- Sample autocorrelation at lags 0..48 of hourly conductivity (d = 0) and its differences (d = 1).
WITH x AS (
    SELECT probe_id, hour_start, conductivity_mean AS v FROM @hourly_conductivity@ AS h
    WHERE conductivity_mean IS NOT NULL
), s AS (
    SELECT probe_id, 0 AS d, row_number() OVER (PARTITION BY probe_id ORDER BY hour_start) AS t, v AS y FROM x
    UNION ALL
    SELECT probe_id, 1, t, y FROM (
        SELECT probe_id, row_number() OVER (PARTITION BY probe_id ORDER BY hour_start) AS t,
               lead(v) OVER (PARTITION BY probe_id ORDER BY hour_start) - v AS y FROM x
    ) WHERE y IS NOT NULL
), c AS (
    SELECT probe_id, d, t, y - avg(y) OVER (PARTITION BY probe_id, d) AS c, count(*) OVER (PARTITION BY probe_id, d) AS m
    FROM s
), sums AS (
    SELECT a.probe_id, a.d, k.lag, any_value(a.m) AS m, sum(a.c * b.c) AS s
    FROM c a CROSS JOIN range(0, 49) k(lag)
    JOIN c b ON a.probe_id = b.probe_id AND a.d = b.d AND b.t = a.t + k.lag
    GROUP BY 1, 2, 3
)
SELECT s1.probe_id, CAST(s1.d AS INTEGER) AS d, CAST(s1.lag AS INTEGER) AS lag, s1.s / s0.s AS acf
FROM sums s1 JOIN sums s0 ON s0.probe_id = s1.probe_id AND s0.d = s1.d AND s0.lag = 0
WHERE s0.s <> 0 AND s1.lag < s1.m
