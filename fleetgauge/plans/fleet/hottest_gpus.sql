-- uses: landed
SELECT host, cloud, region, gpu_idx, gpu_uuid, value AS temp_c, time
FROM landed
WHERE name = 'DCGM_FI_DEV_GPU_TEMP' AND time >= TIMESTAMP '2024-01-31 00:05:30'
QUALIFY row_number() OVER (
    PARTITION BY gpu_uuid
    ORDER BY time DESC, record_id DESC, value DESC, host DESC, cloud DESC, region DESC, gpu_idx DESC
) = 1
ORDER BY temp_c DESC NULLS LAST, gpu_uuid NULLS LAST
LIMIT 10
