-- Median per probe and day of year, then the mean over the current and 27 previous present days.
WITH m AS (
    SELECT probe_id, CAST(dayofyear(ts) AS INTEGER) AS day_of_year, median(conductivity) AS median
    FROM @clean_probe_series@ AS c WHERE conductivity IS NOT NULL GROUP BY 1, 2
)
SELECT probe_id, day_of_year, median,
       CASE WHEN count(median) OVER w = 28 THEN avg(median) OVER w END AS profile
FROM m WINDOW w AS (PARTITION BY probe_id ORDER BY day_of_year ROWS BETWEEN 27 PRECEDING AND CURRENT ROW)
