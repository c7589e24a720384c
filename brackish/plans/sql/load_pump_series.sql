-- Pump series: parsable times on 10-minute marks (seconds ignored), smallest log id per pump and time.
SELECT pump_code, ts, flow, quality FROM (
    SELECT pump_code, ts, flow_m3s AS flow, quality,
           row_number() OVER (PARTITION BY pump_code, ts ORDER BY log_id) AS rn
    FROM (SELECT *, try_strptime(logged_at, '%Y-%m-%d %H:%M:%S') AS ts FROM pump_log)
    WHERE ts IS NOT NULL AND minute(ts) % 10 = 0
) WHERE rn = 1
