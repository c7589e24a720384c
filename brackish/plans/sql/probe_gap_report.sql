-- Runs of more than 6 rows of NULL conductivity per probe in the clean series.
WITH r AS (
    SELECT probe_id, ts, conductivity,
           count(conductivity) OVER (PARTITION BY probe_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run
    FROM @clean_probe_series@ AS c
)
SELECT probe_id, min(ts) AS gap_start, count(*) AS gap_size FROM r WHERE conductivity IS NULL
GROUP BY probe_id, run HAVING count(*) > 6
