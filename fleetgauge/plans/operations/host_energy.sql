-- uses: readings
WITH spans AS (
    SELECT
        gpu_uuid,
        host,
        time,
        epoch(lead(time) OVER gpu - time) AS seconds,
        (value + lead(value) OVER gpu) / 2 * seconds / 3600000 AS energy
    FROM readings
    WHERE name = 'DCGM_FI_DEV_POWER_USAGE'
    WINDOW gpu AS (PARTITION BY gpu_uuid ORDER BY time)
)
SELECT
    spans.host,
    spans.time::DATE AS date,
    sum(seconds) / 3600 AS gpu_hours,
    sum(energy) AS kwh,
    coalesce(sum(seconds) FILTER (util.value < 10), 0) / 3600 AS idle_gpu_hours,
    coalesce(sum(energy) FILTER (util.value < 10), 0) AS idle_kwh
FROM spans
LEFT JOIN (FROM readings WHERE name = 'DCGM_FI_DEV_GPU_UTIL') util USING (gpu_uuid, time)
WHERE seconds <= 60
GROUP BY ALL
