-- uses: readings
WITH instants AS (
    SELECT
        gpu_uuid,
        time,
        max(value) FILTER (name = 'DCGM_FI_DEV_GPU_UTIL') AS util,
        max(value) FILTER (name = 'DCGM_FI_DEV_GPU_TEMP') AS heat,
        max(value) FILTER (name = 'DCGM_FI_DEV_SM_CLOCK') AS clock,
        max(value) FILTER (name = 'DCGM_FI_DEV_FB_USED') AS used,
        max(value) FILTER (name = 'DCGM_FI_DEV_FB_FREE') AS free,
        max(value) FILTER (name = 'DCGM_FI_DEV_XID_ERRORS') AS xid
    FROM readings
    WHERE time >= TIMESTAMP '2024-01-30 23:10:30'
    GROUP BY ALL
),
gpus AS (
    SELECT
        gpu_uuid,
        quantile_cont(util, 0.95) AS util_p95,
        arg_max(heat, time) AS temp_c,
        max(xid) AS max_xid,
        arg_max(used, time) / nullif(arg_max(used, time) + arg_max(free, time), 0) AS memory_share,
        count(*) FILTER (heat > 85 AND clock < 1980) AS throttled_scrapes
    FROM instants
    WHERE coalesce(util, heat, clock, used, free, xid) IS NOT NULL
    GROUP BY gpu_uuid
)
SELECT
    *,
    CASE
        WHEN max_xid > 0 THEN 'faulted'
        WHEN throttled_scrapes > 0 THEN 'throttled'
        WHEN util_p95 < 10 THEN 'idle'
        WHEN memory_share > 0.8 THEN 'memory_pressure'
        ELSE 'ok'
    END AS status
FROM gpus
