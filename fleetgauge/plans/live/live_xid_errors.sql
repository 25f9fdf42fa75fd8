-- uses: landed
SELECT
    window_start,
    cloud,
    region,
    max(value) AS max_xid_seen,
    count(DISTINCT gpu_uuid) AS gpus_affected
FROM (
    SELECT
        date_trunc('hour', time) - to_hours(unnest(range(24))) AS window_start,
        cloud, region, gpu_uuid, value
    FROM landed
    WHERE name = 'DCGM_FI_DEV_XID_ERRORS' AND time IS NOT NULL AND value > 0
)
GROUP BY ALL
