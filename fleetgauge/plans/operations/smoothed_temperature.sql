-- The recurrence unrolled: each earlier reading counts by its share, faded by the time since.
-- uses: readings
WITH shares AS (
    SELECT
        gpu_uuid,
        time,
        value,
        epoch(time - lag(time) OVER (PARTITION BY gpu_uuid ORDER BY time)) AS elapsed,
        coalesce(1 - exp(-elapsed / 60), 1) AS share
    FROM readings
    WHERE name = 'DCGM_FI_DEV_GPU_TEMP'
)
SELECT
    this.gpu_uuid,
    this.time,
    this.value AS temp_c,
    sum(earlier.share * earlier.value * exp(-epoch(this.time - earlier.time) / 60)) AS smoothed_c
FROM shares this
JOIN shares earlier ON earlier.gpu_uuid = this.gpu_uuid AND earlier.time <= this.time
GROUP BY ALL
