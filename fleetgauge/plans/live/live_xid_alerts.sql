-- uses: landed
SELECT
    host,
    gpu_uuid,
    value AS xid,
    time::DATE AS date,
    min(time) AS first_seen,
    max(time) AS last_seen
FROM landed
WHERE name = 'DCGM_FI_DEV_XID_ERRORS' AND time IS NOT NULL AND value > 0
GROUP BY 1, 2, 3, 4
