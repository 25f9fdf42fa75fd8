-- uses: moving_hours
SELECT
    window_start,
    cloud,
    region,
    host,
    gpu_uuid,
    quantile_cont(value, 0.95) AS util_p95,
    avg(value) AS util_avg,
    count(*) AS samples
FROM moving_hours
GROUP BY ALL
HAVING util_p95 < 10
