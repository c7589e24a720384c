-- Each hourly mean beside the next present one per probe.
SELECT * FROM (
    SELECT probe_id, hour_start, conductivity_mean AS value,
           lead(conductivity_mean) OVER (PARTITION BY probe_id ORDER BY hour_start) AS next_value
    FROM @hourly_conductivity@ AS h WHERE conductivity_mean IS NOT NULL
) WHERE next_value IS NOT NULL
