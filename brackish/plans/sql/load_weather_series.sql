-- Hourly weather with hour-ending numbers as start-of-hour timestamps; impossible dates dropped.
SELECT stn, ts, CAST(dd AS DOUBLE) AS dd, CAST(fh AS DOUBLE) AS fh, CAST(t AS DOUBLE) AS t, CAST(rh AS DOUBLE) AS rh
FROM (
    SELECT *, try_strptime(CAST(yyyymmdd AS VARCHAR), '%Y%m%d') + to_hours(hh - 1) AS ts
    FROM weather_hourly WHERE hh BETWEEN 1 AND 24
) WHERE ts IS NOT NULL
