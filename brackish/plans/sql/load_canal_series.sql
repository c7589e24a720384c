-- Canal station series: quotes to spaces, station code from each file's header, footer dropped,
-- first line per station and time, 10-minute grid when the step GCD is 10, then NULL runs of at
-- most 9 rows between two valid values filled linearly by position.
WITH cleaned AS (
    SELECT source_file, line_no,
           trim(replace(field_1, '"', ' ')) AS f1, trim(replace(field_2, '"', ' ')) AS f2,
           trim(replace(field_3, '"', ' ')) AS f3, trim(replace(field_4, '"', ' ')) AS f4
    FROM canal_lines
), hdr AS (
    SELECT source_file, min(substr(f3, 1, 9)) AS station_code FROM cleaned WHERE line_no = 0 GROUP BY 1
), last_line AS (
    SELECT source_file, max(line_no) AS mx FROM cleaned GROUP BY 1
), parsed AS (
    SELECT h.station_code, c.source_file, c.line_no,
           try_strptime(c.f1 || ' ' || c.f2, '%Y/%m/%d %H:%M') AS ts,
           CASE WHEN regexp_full_match(replace(c.f3, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(replace(c.f3, ',', '.') AS DOUBLE) END AS conductivity,
           CASE WHEN regexp_full_match(replace(c.f4, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(replace(c.f4, ',', '.') AS DOUBLE) END AS level
    FROM cleaned c JOIN last_line l USING (source_file) LEFT JOIN hdr h USING (source_file)
    WHERE c.line_no > 0 AND c.line_no <= l.mx - 5
), first_line AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY station_code, ts ORDER BY source_file, line_no) AS rn
        FROM parsed WHERE ts IS NOT NULL
    ) WHERE rn = 1
), steps AS (
    SELECT station_code, min(ts) AS lo, max(ts) AS hi,
           list_reduce(list(step) FILTER (WHERE step > 0), lambda a, b: gcd(a, b)) AS step_gcd
    FROM (SELECT station_code, ts, date_diff('minute', lag(ts) OVER (PARTITION BY station_code ORDER BY ts), ts) AS step
          FROM first_line)
    GROUP BY station_code
), marks AS (
    SELECT station_code, unnest(generate_series(lo, hi, INTERVAL 10 MINUTE)) AS ts FROM steps WHERE step_gcd = 10
), grid AS (
    SELECT station_code, ts, conductivity, level FROM first_line
    UNION ALL
    SELECT m.station_code, m.ts, NULL, NULL FROM marks m ANTI JOIN first_line f
        ON m.station_code = f.station_code AND m.ts = f.ts
), pos AS (
    SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY ts) AS i FROM grid
), nb AS (
    SELECT *,
        last_value(CASE WHEN conductivity IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS c_i0,
        last_value(conductivity IGNORE NULLS) OVER wp AS c_v0,
        first_value(CASE WHEN conductivity IS NOT NULL THEN i END IGNORE NULLS) OVER wf AS c_i1,
        first_value(conductivity IGNORE NULLS) OVER wf AS c_v1,
        last_value(CASE WHEN level IS NOT NULL THEN i END IGNORE NULLS) OVER wp AS l_i0,
        last_value(level IGNORE NULLS) OVER wp AS l_v0,
        first_value(CASE WHEN level IS NOT NULL THEN i END IGNORE NULLS) OVER wf AS l_i1,
        first_value(level IGNORE NULLS) OVER wf AS l_v1
    FROM pos
    WINDOW wp AS (PARTITION BY station_code ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           wf AS (PARTITION BY station_code ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT station_code, ts,
       CASE WHEN conductivity IS NOT NULL THEN conductivity
            WHEN c_i1 - c_i0 - 1 <= 9 THEN c_v0 + (c_v1 - c_v0) * (i - c_i0) / (c_i1 - c_i0) END AS conductivity,
       CASE WHEN level IS NOT NULL THEN level
            WHEN l_i1 - l_i0 - 1 <= 9 THEN l_v0 + (l_v1 - l_v0) * (i - l_i0) / (l_i1 - l_i0) END AS level
FROM nb
