-- uses: moving_hours
SELECT
    window_start,
    cloud,
    region,
    quantile_cont(value, 0.5) AS util_p50_pct,
    quantile_cont(value, 0.95) AS util_p95_pct,
    quantile_cont(value, 0.99) AS util_p99_pct,
    count(*) AS samples
FROM moving_hours
GROUP BY ALL
