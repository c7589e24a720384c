-- Pump log times rounded down, up (an aligned time moves a full step) and to nearest (up from minute 6).
SELECT log_id, ts,
       ts - to_minutes(minute(ts) % 10) AS down,
       ts + to_minutes(10 - minute(ts) % 10) AS up,
       CASE WHEN minute(ts) % 10 >= 6 THEN ts + to_minutes(10 - minute(ts) % 10)
            ELSE ts - to_minutes(minute(ts) % 10) END AS nearest
FROM (SELECT log_id, try_strptime(logged_at, '%Y-%m-%d %H:%M:%S') AS ts FROM pump_log)
WHERE ts IS NOT NULL
