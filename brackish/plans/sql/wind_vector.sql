-- Cyclic wind direction and speed-weighted wind vector components.
SELECT stn, ts, sin(2 * pi() * dd / 360) AS DD_sin, cos(2 * pi() * dd / 360) AS DD_cos,
       sin(2 * pi() * dd / 360) * fh AS DD_sin_FH, cos(2 * pi() * dd / 360) * fh AS DD_cos_FH
FROM @load_weather_series@ AS w
