-- uses: landed
SELECT cloud, region, max(value) AS max_xid_seen, count(DISTINCT gpu_uuid) AS gpus_affected
FROM landed
WHERE name = 'DCGM_FI_DEV_XID_ERRORS' AND time >= TIMESTAMP '2024-01-30 00:10:30' AND value > 0
GROUP BY ALL
