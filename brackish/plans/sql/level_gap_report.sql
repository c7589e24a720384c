-- Gaps of 2 or more rows per level gauge after adding every missing 10-minute mark per group.
WITH lv AS (SELECT * FROM @load_level_series@), bounds AS (
    SELECT group_code, min(ts) AS lo, max(ts) AS hi FROM lv GROUP BY 1
), grid AS (
    SELECT g.group_code, g.ts, l.level_north, l.level_south, l.level_east, l.level_west
    FROM (SELECT group_code, unnest(generate_series(time_bucket(INTERVAL 10 MINUTE, lo + INTERVAL 599 SECOND), hi, INTERVAL 10 MINUTE)) AS ts FROM bounds) g
    LEFT JOIN lv l ON g.group_code = l.group_code AND g.ts = l.ts
    UNION ALL
    SELECT l.group_code, l.ts, l.level_north, l.level_south, l.level_east, l.level_west
    FROM lv l WHERE epoch(l.ts)::BIGINT % 600 <> 0
), longf AS (
    UNPIVOT grid ON level_north, level_south, level_east, level_west INTO NAME channel VALUE v
), longn AS (
    SELECT g.group_code, g.ts, c.channel, l.v
    FROM grid g CROSS JOIN (VALUES ('level_north'), ('level_south'), ('level_east'), ('level_west')) c(channel)
    LEFT JOIN longf l ON l.group_code = g.group_code AND l.ts = g.ts AND l.channel = c.channel
), runs AS (
    SELECT *, count(v) OVER (PARTITION BY group_code, channel ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run
    FROM longn
)
SELECT group_code, channel, min(ts) AS gap_start, count(*) AS gap_size
FROM runs WHERE v IS NULL GROUP BY group_code, channel, run HAVING count(*) >= 2
