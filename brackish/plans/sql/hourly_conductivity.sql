-- Hourly mean of valid conductivity per probe, every hour from the first to the last present one.
WITH b AS (
    SELECT probe_id, date_trunc('hour', ts) AS hour_start, avg(conductivity) AS conductivity_mean,
           count(conductivity) AS n_valid
    FROM @clean_probe_series@ AS c GROUP BY 1, 2
), g AS (
    SELECT probe_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM b GROUP BY probe_id
)
SELECT g.probe_id, g.hour_start, b.conductivity_mean, coalesce(b.n_valid, 0) AS n_valid
FROM g LEFT JOIN b USING (probe_id, hour_start)
