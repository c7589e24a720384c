-- Hourly weather on the 10-minute grid: mean per left-closed bin, every bin from the first to the
-- last occupied one, then each channel filled linearly by row; the last value carries to the end.
WITH binned AS (
    SELECT stn, time_bucket(INTERVAL 10 MINUTE, ts) AS ts, avg(dd) AS dd, avg(fh) AS fh, avg(t) AS t, avg(rh) AS rh
    FROM @load_weather_series@ AS w GROUP BY 1, 2
), bounds AS (
    SELECT stn, min(ts) AS lo, max(ts) AS hi FROM binned GROUP BY stn
), grid AS (
    SELECT g.stn, g.ts, b.dd, b.fh, b.t, b.rh
    FROM (SELECT stn, unnest(generate_series(lo, hi, INTERVAL 10 MINUTE)) AS ts FROM bounds) g
    LEFT JOIN binned b ON g.stn = b.stn AND g.ts = b.ts
), pos AS (
    SELECT *, row_number() OVER (PARTITION BY stn ORDER BY ts) AS i FROM grid
), nb AS (
    SELECT *,
        last_value(CASE WHEN dd IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS a_i0,
        last_value(dd IGNORE NULLS) OVER wp AS a_v0,
        first_value(CASE WHEN dd IS NOT NULL THEN i END IGNORE NULLS) OVER wf AS a_i1,
        first_value(dd IGNORE NULLS) OVER wf AS a_v1,
        last_value(CASE WHEN fh IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS b_i0,
        last_value(fh IGNORE NULLS) OVER wp AS b_v0,
        first_value(CASE WHEN fh IS NOT NULL THEN i END IGNORE NULLS) OVER wf AS b_i1,
        first_value(fh IGNORE NULLS) OVER wf AS b_v1,
        last_value(CASE WHEN t IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS c_i0,
        last_value(t IGNORE NULLS) OVER wp AS c_v0,
        first_value(CASE WHEN t IS NOT NULL THEN i END IGNORE NULLS) OVER wf AS c_i1,
        first_value(t IGNORE NULLS) OVER wf AS c_v1,
        last_value(CASE WHEN rh IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS d_i0,
        last_value(rh IGNORE NULLS) OVER wp AS d_v0,
        first_value(CASE WHEN rh IS NOT NULL THEN i END IGNORE NULLS) OVER wf AS d_i1,
        first_value(rh IGNORE NULLS) OVER wf AS d_v1
    FROM pos
    WINDOW wp AS (PARTITION BY stn ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wf AS (PARTITION BY stn ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT stn, ts,
    CASE WHEN dd IS NOT NULL THEN dd WHEN a_i0 IS NOT NULL AND a_i1 IS NOT NULL
         THEN a_v0 + (a_v1 - a_v0) * (i - a_i0) / (a_i1 - a_i0) WHEN a_i0 IS NOT NULL THEN a_v0 END AS dd,
    CASE WHEN fh IS NOT NULL THEN fh WHEN b_i0 IS NOT NULL AND b_i1 IS NOT NULL
         THEN b_v0 + (b_v1 - b_v0) * (i - b_i0) / (b_i1 - b_i0) WHEN b_i0 IS NOT NULL THEN b_v0 END AS fh,
    CASE WHEN t IS NOT NULL THEN t WHEN c_i0 IS NOT NULL AND c_i1 IS NOT NULL
         THEN c_v0 + (c_v1 - c_v0) * (i - c_i0) / (c_i1 - c_i0) WHEN c_i0 IS NOT NULL THEN c_v0 END AS t,
    CASE WHEN rh IS NOT NULL THEN rh WHEN d_i0 IS NOT NULL AND d_i1 IS NOT NULL
         THEN d_v0 + (d_v1 - d_v0) * (i - d_i0) / (d_i1 - d_i0) WHEN d_i0 IS NOT NULL THEN d_v0 END AS rh
FROM nb
