-- uses: landed
SELECT
    cloud, date_trunc('minute', time) AS minute, sum(value) / 1000 AS kilowatts, count(*) AS samples
FROM landed
WHERE name = 'DCGM_FI_DEV_POWER_USAGE' AND time IS NOT NULL
GROUP BY ALL
