-- uses: landed
WITH counters AS (
    SELECT try_cast(point_attributes AS JSON) ->> 'uuid' AS gpu, time, max(point_value) AS mb
    FROM landed
    WHERE name = 'DCGM_FI_DEV_NVLINK_BANDWIDTH_TOTAL'
        AND time IS NOT NULL AND point_value IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT
        gpu,
        time,
        epoch(time - lag(time) OVER history) AS length,
        mb < lag(mb) OVER history AS fell,
        if(fell, mb, mb - lag(mb) OVER history) AS traffic
    FROM counters
    WHERE gpu IS NOT NULL
    WINDOW history AS (PARTITION BY gpu ORDER BY time)
)
SELECT
    gpu AS gpu_uuid,
    date_trunc('hour', time) AS hour,
    sum(traffic) AS megabytes,
    sum(length) AS seconds,
    sum(traffic) / sum(length) AS mb_per_second,
    max(traffic / length) AS peak_mb_per_second,
    count(*) FILTER (fell) AS resets
FROM spans
WHERE length <= 60
GROUP BY ALL
