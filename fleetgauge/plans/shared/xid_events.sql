-- Error codes that differ from the GPU's reading before.
-- uses: readings
SELECT
    gpu_uuid,
    host,
    time,
    value AS xid,
    lag(value) OVER (PARTITION BY gpu_uuid ORDER BY time) AS previous_xid
FROM readings
WHERE name = 'DCGM_FI_DEV_XID_ERRORS'
QUALIFY xid > 0 AND xid <> previous_xid
