-- The last 36 hourly values of each probe are test.
SELECT probe_id, hour_start, NOT (r > n - 36) AS in_train, r > n - 36 AS in_test FROM (
    SELECT probe_id, hour_start, row_number() OVER (PARTITION BY probe_id ORDER BY hour_start) AS r,
           count(*) OVER (PARTITION BY probe_id) AS n
    FROM @hourly_conductivity@ AS h WHERE conductivity_mean IS NOT NULL
)
