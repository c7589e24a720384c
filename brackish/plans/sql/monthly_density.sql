-- Gaussian kernel density per probe and month on 50 points from min to max, bandwidth s * n^(-1/5).
WITH c AS (SELECT probe_id, CAST(month(ts) AS INTEGER) AS month, conductivity AS x
           FROM @clean_probe_series@ AS y WHERE conductivity IS NOT NULL),
st AS (
    SELECT probe_id, month, count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi FROM c GROUP BY 1, 2
    HAVING count(*) >= 2 AND stddev_samp(x) > 0
), pts AS (
    SELECT probe_id, month, n, s * pow(n, -0.2) AS h, CAST(p AS INTEGER) AS point_no, lo + (hi - lo) * p / 49.0 AS point
    FROM st, range(0, 50) r(p)
)
SELECT pts.probe_id, pts.month, pts.point_no, pts.point,
       sum(exp(-0.5 * ((pts.point - c.x) / pts.h) ^ 2) / sqrt(2 * pi())) / (pts.n * pts.h) AS density
FROM pts JOIN c USING (probe_id, month)
GROUP BY pts.probe_id, pts.month, pts.point_no, pts.point, pts.n, pts.h
