-- uses: landed
SELECT cloud, minute, sum(watts) / 1000 AS kilowatts
FROM (
    SELECT cloud, host, gpu_idx, gpu_uuid, date_trunc('minute', time) AS minute, avg(value) AS watts
    FROM landed
    WHERE name = 'DCGM_FI_DEV_POWER_USAGE' AND value IS NOT NULL
        AND time >= TIMESTAMP '2024-01-30 18:10:30'
    GROUP BY ALL
)
GROUP BY ALL
