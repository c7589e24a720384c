-- Calendar parts (hour, weekday with Monday 0, days in the month, month) and their encodings on
-- periods 23, 6, 31 and 12.
WITH p AS (
    SELECT probe_id, ts, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
           CAST(day(last_day(ts)) AS INTEGER) AS monthday, CAST(month(ts) AS INTEGER) AS month
    FROM @segment_probe_series@ AS s
)
SELECT probe_id, ts, hour, weekday, monthday, month,
       sin(2 * pi() * hour / 23) AS hour_sin, cos(2 * pi() * hour / 23) AS hour_cos,
       sin(2 * pi() * weekday / 6) AS weekday_sin, cos(2 * pi() * weekday / 6) AS weekday_cos,
       sin(2 * pi() * monthday / 31) AS monthday_sin, cos(2 * pi() * monthday / 31) AS monthday_cos,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos
FROM p
