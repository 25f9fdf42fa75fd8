-- uses: landed
SELECT
    gpu_uuid,
    time AS gap_start,
    lead(time) OVER (PARTITION BY gpu_uuid ORDER BY time) AS gap_end,
    date_diff('microsecond', time, coalesce(gap_end, TIMESTAMP '2024-01-31 00:10:30')) / 1e6
        AS seconds
FROM (SELECT DISTINCT gpu_uuid, time FROM landed WHERE gpu_uuid IS NOT NULL AND time IS NOT NULL)
QUALIFY seconds > 30
