SELECT *
FROM (
    SELECT
        make_timestamp(epoch_us(snapshot_time)) AS time,
        unnest([
            {'name': 'DCGM_FI_DEV_GPU_UTIL', 'value': util},
            {'name': 'DCGM_FI_DEV_MEM_COPY_UTIL', 'value': util * 0.7},
            {'name': 'DCGM_FI_DEV_GPU_TEMP', 'value': temp_c},
            {'name': 'DCGM_FI_DEV_POWER_USAGE', 'value': power_w},
            {'name': 'DCGM_FI_DEV_FB_USED', 'value': fb_used},
            {'name': 'DCGM_FI_DEV_FB_FREE', 'value': fb_total - fb_used},
            {'name': 'DCGM_FI_DEV_SM_CLOCK', 'value': sm_clock},
            {'name': 'DCGM_FI_DEV_MEM_CLOCK', 'value': mem_clock},
            {'name': 'DCGM_FI_DEV_XID_ERRORS', 'value': xid_last::DOUBLE},
            {'name': 'DCGM_FI_PROF_GR_ENGINE_ACTIVE', 'value': util / 100},
            {'name': 'DCGM_FI_DEV_NVLINK_BANDWIDTH_TOTAL', 'value': nvlink_mb}
        ], recursive := true),
        gpu_index::TEXT AS gpu_idx,
        gpu_uuid,
        device,
        model_name,
        hostname AS host,
        pci_bus_id,
        cloud_provider AS cloud,
        cloud_region AS region
    FROM gpu_snapshots
)
WHERE isfinite(value)
