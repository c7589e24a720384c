-- Level gauges filled linearly by row position between valid values; leading NULLs stay, the last
-- value carries to the end.
WITH pos AS (
    SELECT *, row_number() OVER (PARTITION BY group_code ORDER BY ts) AS i FROM @load_level_series@
), nb AS (
    SELECT *,
        last_value(CASE WHEN level_north IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS n_i0,
        last_value(level_north IGNORE NULLS) OVER wp AS n_v0,
        first_value(CASE WHEN level_north IS NOT NULL THEN i END IGNORE NULLS) OVER wf AS n_i1,
        first_value(level_north IGNORE NULLS) OVER wf AS n_v1,
        last_value(CASE WHEN level_south IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS s_i0,
        last_value(level_south IGNORE NULLS) OVER wp AS s_v0,
        first_value(CASE WHEN level_south IS NOT NULL THEN i END IGNORE NULLS) OVER wf AS s_i1,
        first_value(level_south IGNORE NULLS) OVER wf AS s_v1,
        last_value(CASE WHEN level_east IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS e_i0,
        last_value(level_east IGNORE NULLS) OVER wp AS e_v0,
        first_value(CASE WHEN level_east IS NOT NULL THEN i END IGNORE NULLS) OVER wf AS e_i1,
        first_value(level_east IGNORE NULLS) OVER wf AS e_v1,
        last_value(CASE WHEN level_west IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS w_i0,
        last_value(level_west IGNORE NULLS) OVER wp AS w_v0,
        first_value(CASE WHEN level_west IS NOT NULL THEN i END IGNORE NULLS) OVER wf AS w_i1,
        first_value(level_west IGNORE NULLS) OVER wf AS w_v1
    FROM pos
    WINDOW wp AS (PARTITION BY group_code ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wf AS (PARTITION BY group_code ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT group_code, ts,
    CASE WHEN level_north IS NOT NULL THEN level_north
         WHEN n_i0 IS NOT NULL AND n_i1 IS NOT NULL THEN n_v0 + (n_v1 - n_v0) * (i - n_i0) / (n_i1 - n_i0)
         WHEN n_i0 IS NOT NULL THEN n_v0 END AS level_north,
    CASE WHEN level_south IS NOT NULL THEN level_south
         WHEN s_i0 IS NOT NULL AND s_i1 IS NOT NULL THEN s_v0 + (s_v1 - s_v0) * (i - s_i0) / (s_i1 - s_i0)
         WHEN s_i0 IS NOT NULL THEN s_v0 END AS level_south,
    CASE WHEN level_east IS NOT NULL THEN level_east
         WHEN e_i0 IS NOT NULL AND e_i1 IS NOT NULL THEN e_v0 + (e_v1 - e_v0) * (i - e_i0) / (e_i1 - e_i0)
         WHEN e_i0 IS NOT NULL THEN e_v0 END AS level_east,
    CASE WHEN level_west IS NOT NULL THEN level_west
         WHEN w_i0 IS NOT NULL AND w_i1 IS NOT NULL THEN w_v0 + (w_v1 - w_v0) * (i - w_i0) / (w_i1 - w_i0)
         WHEN w_i0 IS NOT NULL THEN w_v0 END AS level_west
FROM nb
