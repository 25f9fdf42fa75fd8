-- uses: landed
SELECT
    cloud,
    region,
    quantile_cont(value, 0.5) AS util_p50_pct,
    quantile_cont(value, 0.95) AS util_p95_pct,
    quantile_cont(value, 0.99) AS util_p99_pct,
    count(*) AS samples
FROM landed
WHERE name = 'DCGM_FI_DEV_GPU_UTIL' AND time >= TIMESTAMP '2024-01-30 23:10:30'
GROUP BY ALL
