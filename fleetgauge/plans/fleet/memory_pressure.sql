-- uses: landed
WITH newest AS (
    SELECT host, gpu_uuid, name, value
    FROM landed
    WHERE time >= TIMESTAMP '2024-01-31 00:05:30'
    QUALIFY row_number() OVER (
        PARTITION BY gpu_uuid, name ORDER BY time DESC, record_id DESC, value DESC, host DESC
    ) = 1
)
SELECT
    used.host,
    used.gpu_uuid,
    used.value AS used_mib,
    free.value AS free_mib,
    round((100 * used.value / (used.value + free.value))::DECIMAL(30, 12), 1)::DOUBLE AS pct_used
FROM newest used
JOIN newest free
    ON used.host IS NOT DISTINCT FROM free.host AND used.gpu_uuid IS NOT DISTINCT FROM free.gpu_uuid
WHERE used.name = 'DCGM_FI_DEV_FB_USED' AND free.name = 'DCGM_FI_DEV_FB_FREE'
    AND used.value / nullif(used.value + free.value, 0) > 0.8
