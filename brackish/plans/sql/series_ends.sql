-- First and last row of every probe.
SELECT probe_id, 'first' AS "end", ts, temperature, conductivity FROM (
    SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY ts) AS r FROM @clean_probe_series@ AS c) WHERE r = 1
UNION ALL
SELECT probe_id, 'last', ts, temperature, conductivity FROM (
    SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY ts DESC) AS r FROM @clean_probe_series@ AS c) WHERE r = 1
