-- Each probe's rows after its last time minus 30 days.
SELECT probe_id, ts, temperature, conductivity FROM (
    SELECT *, max(ts) OVER (PARTITION BY probe_id) AS last_ts FROM @clean_probe_series@ AS c
) WHERE ts > last_ts - INTERVAL 30 DAY
