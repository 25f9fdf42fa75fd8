-- uses: landed
SELECT
    cloud,
    region,
    host,
    gpu_uuid,
    quantile_cont(value, 0.95) AS util_p95,
    avg(value) AS util_avg,
    count(*) AS samples
FROM landed
WHERE name = 'DCGM_FI_DEV_GPU_UTIL' AND time >= TIMESTAMP '2024-01-30 23:10:30'
GROUP BY ALL
HAVING util_p95 < 10
