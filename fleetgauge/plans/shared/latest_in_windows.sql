-- The latest temperature and memory rows of each GPU in every moving five minutes.
-- uses: landed
SELECT window_start, gpu_uuid, name, host, value, time
FROM (
    SELECT
        date_trunc('minute', time) - to_minutes(unnest(range(5))) AS window_start,
        gpu_uuid, name, host, value, time, record_id
    FROM landed
    WHERE name IN ('DCGM_FI_DEV_GPU_TEMP', 'DCGM_FI_DEV_FB_USED', 'DCGM_FI_DEV_FB_FREE')
        AND time IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY window_start, gpu_uuid, name
    ORDER BY time DESC, record_id DESC, value DESC, host DESC
) = 1
