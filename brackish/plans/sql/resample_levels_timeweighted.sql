-- Levels sampled every 10 minutes from the first reading floored to 10 minutes until the last, by
-- time-weighted linear interpolation between the neighbouring valid readings.
WITH r AS (
    SELECT group_code, ts, level_north, level_south, level_east, level_west, level_inlet FROM (
        SELECT group_code, CAST(measured_at AS TIMESTAMP) AS ts,
               nullif(level_north, -999) AS level_north, nullif(level_south, -999) AS level_south,
               nullif(level_east, -999) AS level_east, nullif(level_west, -999) AS level_west,
               nullif(level_inlet, -999) AS level_inlet,
               row_number() OVER (PARTITION BY group_code, measured_at ORDER BY reading_id) AS rn
        FROM level_readings
    ) WHERE rn = 1
), bounds AS (
    SELECT group_code, time_bucket(INTERVAL 10 MINUTE, min(ts)) AS lo, max(ts) AS hi FROM r GROUP BY 1
), g AS (
    SELECT group_code, unnest(generate_series(lo, hi, INTERVAL 10 MINUTE)) AS ts FROM bounds
), u AS (
    SELECT group_code, ts, 1 AS kind, level_north, level_south, level_east, level_west, level_inlet FROM r
    UNION ALL
    SELECT group_code, ts, 2, NULL, NULL, NULL, NULL, NULL FROM g
), nb AS (
    SELECT *,
        last_value(CASE WHEN level_north IS NOT NULL THEN ts END IGNORE NULLS) OVER wp AS a_t0,
        last_value(level_north IGNORE NULLS) OVER wp AS a_v0,
        first_value(CASE WHEN level_north IS NOT NULL THEN ts END IGNORE NULLS) OVER wf AS a_t1,
        first_value(level_north IGNORE NULLS) OVER wf AS a_v1,
        last_value(CASE WHEN level_south IS NOT NULL THEN ts END IGNORE NULLS) OVER wp AS b_t0,
        last_value(level_south IGNORE NULLS) OVER wp AS b_v0,
        first_value(CASE WHEN level_south IS NOT NULL THEN ts END IGNORE NULLS) OVER wf AS b_t1,
        first_value(level_south IGNORE NULLS) OVER wf AS b_v1,
        last_value(CASE WHEN level_east IS NOT NULL THEN ts END IGNORE NULLS) OVER wp AS c_t0,
        last_value(level_east IGNORE NULLS) OVER wp AS c_v0,
        first_value(CASE WHEN level_east IS NOT NULL THEN ts END IGNORE NULLS) OVER wf AS c_t1,
        first_value(level_east IGNORE NULLS) OVER wf AS c_v1,
        last_value(CASE WHEN level_west IS NOT NULL THEN ts END IGNORE NULLS) OVER wp AS d_t0,
        last_value(level_west IGNORE NULLS) OVER wp AS d_v0,
        first_value(CASE WHEN level_west IS NOT NULL THEN ts END IGNORE NULLS) OVER wf AS d_t1,
        first_value(level_west IGNORE NULLS) OVER wf AS d_v1,
        last_value(CASE WHEN level_inlet IS NOT NULL THEN ts END IGNORE NULLS) OVER wp AS e_t0,
        last_value(level_inlet IGNORE NULLS) OVER wp AS e_v0,
        first_value(CASE WHEN level_inlet IS NOT NULL THEN ts END IGNORE NULLS) OVER wf AS e_t1,
        first_value(level_inlet IGNORE NULLS) OVER wf AS e_v1
    FROM u
    WINDOW wp AS (PARTITION BY group_code ORDER BY ts, kind ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wf AS (PARTITION BY group_code ORDER BY ts, kind ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT group_code, ts,
    CASE WHEN a_t0 = ts THEN a_v0 WHEN a_t1 IS NOT NULL AND a_t0 IS NOT NULL THEN a_v0 + (a_v1 - a_v0)
         * epoch_us(ts - a_t0) / epoch_us(a_t1 - a_t0) END AS level_north,
    CASE WHEN b_t0 = ts THEN b_v0 WHEN b_t1 IS NOT NULL AND b_t0 IS NOT NULL THEN b_v0 + (b_v1 - b_v0)
         * epoch_us(ts - b_t0) / epoch_us(b_t1 - b_t0) END AS level_south,
    CASE WHEN c_t0 = ts THEN c_v0 WHEN c_t1 IS NOT NULL AND c_t0 IS NOT NULL THEN c_v0 + (c_v1 - c_v0)
         * epoch_us(ts - c_t0) / epoch_us(c_t1 - c_t0) END AS level_east,
    CASE WHEN d_t0 = ts THEN d_v0 WHEN d_t1 IS NOT NULL AND d_t0 IS NOT NULL THEN d_v0 + (d_v1 - d_v0)
         * epoch_us(ts - d_t0) / epoch_us(d_t1 - d_t0) END AS level_west,
    CASE WHEN e_t0 = ts THEN e_v0 WHEN e_t1 IS NOT NULL AND e_t0 IS NOT NULL THEN e_v0 + (e_v1 - e_v0)
         * epoch_us(ts - e_t0) / epoch_us(e_t1 - e_t0) END AS level_inlet
FROM nb WHERE kind = 2
