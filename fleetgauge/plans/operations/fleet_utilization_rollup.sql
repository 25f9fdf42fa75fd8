-- uses: landed
SELECT
    CASE grouping(cloud, region, host)
        WHEN 7 THEN 'fleet' WHEN 3 THEN 'cloud' WHEN 1 THEN 'region' ELSE 'host'
    END AS level,
    cloud,
    region,
    host,
    count(*) AS samples,
    count(DISTINCT gpu_uuid) AS gpus,
    avg(value) AS util_avg,
    quantile_cont(value, 0.95) AS util_p95
FROM landed
WHERE name = 'DCGM_FI_DEV_GPU_UTIL' AND value IS NOT NULL
GROUP BY ROLLUP (cloud, region, host)
