-- uses: landed
SELECT
    gpu_uuid,
    date_trunc('minute', time) AS minute,
    max(value) FILTER (name = 'DCGM_FI_DEV_GPU_UTIL') AS util_pct,
    max(value) FILTER (name = 'DCGM_FI_DEV_MEM_COPY_UTIL') AS mem_util_pct,
    max(value) FILTER (name = 'DCGM_FI_DEV_GPU_TEMP') AS temp_c,
    max(value) FILTER (name = 'DCGM_FI_DEV_POWER_USAGE') AS power_w,
    max(value) FILTER (name = 'DCGM_FI_DEV_FB_USED') AS used_mib,
    max(value) FILTER (name = 'DCGM_FI_DEV_FB_FREE') AS free_mib,
    max(value) FILTER (name = 'DCGM_FI_DEV_SM_CLOCK') AS sm_clock_mhz,
    max(value) FILTER (name = 'DCGM_FI_DEV_MEM_CLOCK') AS mem_clock_mhz,
    max(value) FILTER (name = 'DCGM_FI_DEV_XID_ERRORS') AS xid,
    max(value) FILTER (name = 'DCGM_FI_DEV_NVLINK_BANDWIDTH_TOTAL') AS nvlink_mb,
    max(value) FILTER (name = 'DCGM_FI_PROF_GR_ENGINE_ACTIVE') AS engine_active
FROM landed
WHERE service_name = 'gpu-fleet' AND time IS NOT NULL AND gpu_uuid IS NOT NULL
    AND regexp_full_match(
        name,
        'DCGM_FI_PROF_GR_ENGINE_ACTIVE|DCGM_FI_DEV_(GPU_UTIL|MEM_COPY_UTIL|GPU_TEMP|POWER_USAGE'
        || '|FB_USED|FB_FREE|SM_CLOCK|MEM_CLOCK|XID_ERRORS|NVLINK_BANDWIDTH_TOTAL)'
    )
GROUP BY ALL
