-- uses: readings
WITH polls AS (
    SELECT
        gpu_uuid,
        time,
        max(value) FILTER (name = 'DCGM_FI_DEV_GPU_TEMP') AS heat,
        max(value) FILTER (name = 'DCGM_FI_DEV_SM_CLOCK') AS clock
    FROM readings
    GROUP BY ALL
    HAVING heat IS NOT NULL AND clock IS NOT NULL
),
marked AS (
    SELECT
        *,
        lag(heat > 85 AND clock < 1980) OVER gpu AND time - lag(time) OVER gpu <= INTERVAL 30 SECOND
            AS continues
    FROM polls
    WINDOW gpu AS (PARTITION BY gpu_uuid ORDER BY time)
)
SELECT
    gpu_uuid,
    min(time) AS start_time,
    max(time) AS end_time,
    count(*) AS scrapes,
    max(heat) AS peak_temp_c,
    min(clock) AS min_clock_mhz,
    100 * (1 - avg(clock) / 1980) AS clock_loss_pct
FROM (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY gpu_uuid ORDER BY time) AS episode
    FROM marked
    WHERE heat > 85 AND clock < 1980
)
GROUP BY gpu_uuid, episode
