-- uses: landed
SELECT cloud, region, host, count(*) AS gpus, max(p95) AS max_util_p95, sum(power) AS watts
FROM (
    SELECT
        cloud,
        region,
        host,
        quantile_cont(value, 0.95) FILTER (name = 'DCGM_FI_DEV_GPU_UTIL') AS p95,
        avg(value) FILTER (name = 'DCGM_FI_DEV_POWER_USAGE') AS power
    FROM landed
    WHERE name IN ('DCGM_FI_DEV_GPU_UTIL', 'DCGM_FI_DEV_POWER_USAGE')
        AND time >= TIMESTAMP '2024-01-30 23:10:30' AND value IS NOT NULL AND host IS NOT NULL
    GROUP BY cloud, region, host, gpu_idx, gpu_uuid
)
GROUP BY ALL
HAVING bool_and(coalesce(p95 < 10, false))
