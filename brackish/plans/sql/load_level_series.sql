-- Level gauges on 10-minute marks (seconds ignored), -999 as NULL, smallest reading id per group and time.
SELECT group_code, ts, level_north, level_south, level_east, level_west FROM (
    SELECT group_code, CAST(measured_at AS TIMESTAMP) AS ts,
           nullif(level_north, -999) AS level_north, nullif(level_south, -999) AS level_south,
           nullif(level_east, -999) AS level_east, nullif(level_west, -999) AS level_west,
           row_number() OVER (PARTITION BY group_code, measured_at ORDER BY reading_id) AS rn
    FROM level_readings WHERE minute(measured_at) % 10 = 0
) WHERE rn = 1
