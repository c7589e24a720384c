-- Clean probe series: footers dropped, text parsed, range and repeat masks, first line per probe and
-- time, then empty rows at missing 10-minute marks for probes whose step GCD is 10.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no DESC) AS from_end
    FROM probe_lines
), parsed AS (
    SELECT probe_id, station_code, source_file, line_no,
           try_strptime(datum || ' ' || tijd, '%Y-%m-%d %H:%M') AS ts,
           CASE WHEN regexp_full_match(trim(replace(temperature_text, ',', '.')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(trim(replace(temperature_text, ',', '.')) AS DOUBLE) END AS t_raw,
           CASE WHEN regexp_full_match(trim(replace(conductivity_text, ',', '.')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(trim(replace(conductivity_text, ',', '.')) AS DOUBLE) END AS c_raw
    FROM ranked WHERE from_end > 5
), first_line AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY probe_id, ts ORDER BY source_file, line_no) AS rn
        FROM parsed WHERE ts IS NOT NULL
    ) WHERE rn = 1
), masked AS (
    SELECT probe_id, station_code, ts,
           CASE WHEN t_raw < 100 THEN t_raw END AS temperature,
           CASE WHEN c_raw >= 0 AND c_raw < 100 THEN c_raw END AS c_ranged
    FROM first_line
), repeats AS (
    SELECT probe_id, station_code, ts, temperature,
           CASE WHEN c_ranged = lag(c_ranged) OVER w THEN NULL ELSE c_ranged END AS conductivity,
           date_diff('minute', lag(ts) OVER w, ts) AS step
    FROM masked WINDOW w AS (PARTITION BY probe_id ORDER BY ts)
), steps AS (
    SELECT probe_id, min(station_code) AS station_code, min(ts) AS lo, max(ts) AS hi,
           list_reduce(list(step) FILTER (WHERE step > 0), lambda a, b: gcd(a, b)) AS step_gcd
    FROM repeats GROUP BY probe_id
), marks AS (
    SELECT probe_id, station_code, unnest(generate_series(lo, hi, INTERVAL 10 MINUTE)) AS ts
    FROM steps WHERE step_gcd = 10
)
SELECT probe_id, station_code, ts, temperature, conductivity, strftime(ts, '%b') AS month FROM repeats
UNION ALL
SELECT m.probe_id, m.station_code, m.ts, NULL, NULL, strftime(m.ts, '%b')
FROM marks m ANTI JOIN repeats r ON m.probe_id = r.probe_id AND m.ts = r.ts
