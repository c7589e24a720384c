-- River discharge: last line per gauge, time and file; valid values only; greatest file name wins.
WITH parsed AS (
    SELECT location_code, source_file, line_no,
           try_strptime(obs_date || ' ' || obs_time, '%d-%m-%Y %H:%M:%S') AS ts,
           CASE WHEN regexp_full_match(trim(replace(value_text, ',', '.')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(trim(replace(value_text, ',', '.')) AS DOUBLE) END AS discharge
    FROM discharge_lines
), per_file AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY location_code, ts, source_file ORDER BY line_no DESC) AS rn
        FROM parsed WHERE ts IS NOT NULL
    ) WHERE rn = 1 AND discharge > 0 AND discharge < 1000000
)
SELECT location_code, ts, discharge, source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY location_code, ts ORDER BY source_file DESC) AS rk FROM per_file
) WHERE rk = 1
