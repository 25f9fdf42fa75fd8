-- uses: readings
SELECT gpu_uuid, grid_time, arg_max(value, time) AS util_pct, max(time) AS reading_time
FROM (
    SELECT *, date_trunc('minute', time) + to_minutes(unnest(range(6))) AS grid_time
    FROM readings
    WHERE name = 'DCGM_FI_DEV_GPU_UTIL'
)
WHERE time BETWEEN grid_time - INTERVAL 5 MINUTE AND grid_time
GROUP BY ALL
