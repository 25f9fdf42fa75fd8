-- uses: both_feeds
SELECT gpu_uuid, name, time, value, host, record_id
FROM both_feeds
WHERE starts_with(name, 'DCGM_') AND time IS NOT NULL AND gpu_uuid IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY gpu_uuid, name ORDER BY time DESC, record_id DESC, value DESC, host DESC
) = 1
