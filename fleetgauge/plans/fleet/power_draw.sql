-- uses: landed
SELECT cloud, date_trunc('minute', time) AS minute, sum(value) / 1000 AS kilowatts
FROM landed
WHERE name = 'DCGM_FI_DEV_POWER_USAGE' AND time >= TIMESTAMP '2024-01-30 18:10:30'
GROUP BY ALL
