-- uses: landed
WITH codes AS (
    SELECT cloud, region, gpu_uuid, time, value
    FROM landed
    WHERE name = 'DCGM_FI_DEV_XID_ERRORS' AND time >= TIMESTAMP '2024-01-30 00:10:30'
        AND gpu_uuid IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gpu_uuid, time ORDER BY value DESC, cloud DESC, region DESC
    ) = 1
)
SELECT
    cloud,
    region,
    count(*) FILTER (is_event) AS events,
    count(*) FILTER (is_event) / 24 AS events_per_hour,
    count(DISTINCT gpu_uuid) AS gpus
FROM (
    SELECT
        *,
        value > 0 AND value <> lag(value) OVER (PARTITION BY gpu_uuid ORDER BY time) AS is_event
    FROM codes
)
GROUP BY ALL
