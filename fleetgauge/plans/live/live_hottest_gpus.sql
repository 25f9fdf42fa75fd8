-- uses: latest_in_windows
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY value DESC, gpu_uuid)::INT AS position,
    gpu_uuid,
    host,
    value AS temp_c,
    time
FROM latest_in_windows
WHERE name = 'DCGM_FI_DEV_GPU_TEMP'
QUALIFY position <= 10
