-- Pump on/off streaks: maximal runs of equal is_active per pump in time order.
WITH s AS (
    SELECT *, CASE WHEN flow > 0 THEN 1 ELSE 0 END AS is_active FROM @load_pump_series@
), c AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR prev <> is_active THEN 1 ELSE 0 END)
                  OVER (PARTITION BY pump_code ORDER BY ts ROWS UNBOUNDED PRECEDING) AS streak
    FROM (SELECT *, lag(is_active) OVER (PARTITION BY pump_code ORDER BY ts) AS prev FROM s)
)
SELECT pump_code, min(ts) AS streak_start, max(ts) AS streak_end, CAST(min(is_active) AS INTEGER) AS is_active,
       count(*) AS n_rows, avg(flow) AS mean_flow
FROM c GROUP BY pump_code, streak
