-- uses: landed
SELECT
    cloud,
    host,
    gpu_uuid,
    date_trunc('minute', time) AS minute,
    max(value) FILTER (name = 'DCGM_FI_DEV_GPU_TEMP') AS temp_c,
    max(value) FILTER (name = 'DCGM_FI_DEV_SM_CLOCK') AS sm_clock_mhz
FROM landed
WHERE time >= TIMESTAMP '2024-01-30 23:10:30'
GROUP BY ALL
HAVING temp_c > 85 AND sm_clock_mhz < 1980
