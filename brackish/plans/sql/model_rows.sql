-- Model rows: segment rows with conductivity, its 6 lags and 6 future targets all present, split
-- per probe at floor(0.8 n) in time order, the cut row in both parts.
WITH f AS (
    SELECT probe_id, ts, conductivity,
           lag(conductivity, 1) OVER w AS l1, lag(conductivity, 2) OVER w AS l2, lag(conductivity, 3) OVER w AS l3,
           lag(conductivity, 4) OVER w AS l4, lag(conductivity, 5) OVER w AS l5, lag(conductivity, 6) OVER w AS l6,
           lead(conductivity, 1) OVER w AS y1, lead(conductivity, 2) OVER w AS y2, lead(conductivity, 3) OVER w AS y3,
           lead(conductivity, 4) OVER w AS y4, lead(conductivity, 5) OVER w AS y5, lead(conductivity, 6) OVER w AS y6,
           lead(ts, 1) OVER w AS t1, lead(ts, 2) OVER w AS t2, lead(ts, 3) OVER w AS t3,
           lead(ts, 4) OVER w AS t4, lead(ts, 5) OVER w AS t5, lead(ts, 6) OVER w AS t6
    FROM @segment_probe_series@ AS s
    WINDOW w AS (PARTITION BY probe_id, segment_id ORDER BY ts)
), c AS (
    SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY ts) - 1 AS r, count(*) OVER (PARTITION BY probe_id) AS n
    FROM f
    WHERE conductivity IS NOT NULL AND l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL AND l4 IS NOT NULL
      AND l5 IS NOT NULL AND l6 IS NOT NULL AND y1 IS NOT NULL AND y2 IS NOT NULL AND y3 IS NOT NULL
      AND y4 IS NOT NULL AND y5 IS NOT NULL AND y6 IS NOT NULL
)
SELECT *, r <= floor(0.8 * n) AS in_train, r >= floor(0.8 * n) AS in_test FROM c
