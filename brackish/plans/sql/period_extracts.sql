-- Clean readings in each named period (the job's default periods); a date end covers its day.
WITH p(period_name, s, e) AS (VALUES
    ('year_2023', TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01'),
    ('year_2024', TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01'),
    ('summer_2023', TIMESTAMP '2023-06-01', TIMESTAMP '2023-09-01'),
    ('winter_2023_2024', TIMESTAMP '2023-12-01', TIMESTAMP '2024-03-01'))
SELECT p.period_name, c.probe_id, c.ts, c.conductivity
FROM @clean_probe_series@ AS c JOIN p ON c.ts >= p.s AND c.ts < p.e
UNION ALL
SELECT 'storm_week', probe_id, ts, conductivity FROM @clean_probe_series@ AS c2
WHERE ts BETWEEN TIMESTAMP '2023-10-30 00:00:00' AND TIMESTAMP '2023-11-05 12:00:00'
