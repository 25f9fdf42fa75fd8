-- uses: both_feeds
SELECT
    date_trunc('hour', time) AS hour,
    gpu_uuid,
    name,
    count(*) AS readings,
    min(reading) AS min_value,
    max(reading) AS max_value,
    avg(reading) AS avg_value,
    arg_max(reading, time) AS last_value
FROM (
    SELECT gpu_uuid, name, time, max(value) AS reading
    FROM both_feeds
    WHERE starts_with(name, 'DCGM_') AND time IS NOT NULL AND gpu_uuid IS NOT NULL
        AND value IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
