-- uses: xid_events, readings
SELECT
    e.gpu_uuid,
    e.time,
    e.xid,
    e.previous_xid,
    arg_max(r.value, r.time) FILTER (r.name = 'DCGM_FI_DEV_GPU_UTIL') AS util_pct,
    arg_max(r.value, r.time) FILTER (r.name = 'DCGM_FI_DEV_GPU_TEMP') AS temp_c,
    arg_max(r.value, r.time) FILTER (r.name = 'DCGM_FI_DEV_POWER_USAGE') AS power_w,
    max(r.value) FILTER (r.name = 'DCGM_FI_DEV_GPU_TEMP') AS max_temp_c
FROM xid_events e
LEFT JOIN readings r
    ON r.gpu_uuid = e.gpu_uuid AND r.time >= e.time - INTERVAL 5 MINUTE AND r.time < e.time
GROUP BY ALL
