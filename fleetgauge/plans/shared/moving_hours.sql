-- Each utilization sample once for each of the twelve moving hours that it is in.
-- uses: landed
SELECT
    time_bucket(INTERVAL 5 MINUTE, time) - to_minutes(unnest(range(0, 60, 5))) AS window_start,
    cloud,
    region,
    host,
    gpu_uuid,
    value
FROM landed
WHERE name = 'DCGM_FI_DEV_GPU_UTIL' AND time IS NOT NULL
