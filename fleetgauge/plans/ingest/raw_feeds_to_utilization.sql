-- uses: landed_scrapes, otlp_points
WITH arrived AS (
    SELECT name, time, type <> 'counter' AS is_gauge, value, cloud, region
    FROM landed_scrapes
    UNION ALL
    SELECT
        name,
        make_timestamp(time_unix_nano // 1000),
        metric_type = 'gauge',
        number,
        (list_filter(pairs, lambda a: (a ->> 'key') = 'cloud_provider')[-1] ->> '$.value.*')[1],
        (list_filter(pairs, lambda a: (a ->> 'key') = 'cloud_region')[-1] ->> '$.value.*')[1]
    FROM (SELECT *, point -> '$.attributes[*]' AS pairs FROM otlp_points)
    WHERE outcome = 'landed'
)
SELECT
    if(is_gauge, arrived.cloud, NULL) AS cloud,
    if(is_gauge, arrived.region, NULL) AS region,
    quantile_cont(value, 0.5) FILTER (is_gauge) AS util_p50_pct,
    quantile_cont(value, 0.95) FILTER (is_gauge) AS util_p95_pct,
    quantile_cont(value, 0.99) FILTER (is_gauge) AS util_p99_pct,
    count(*) AS samples
FROM arrived
WHERE name = 'DCGM_FI_DEV_GPU_UTIL' AND time >= TIMESTAMP '2024-01-30 23:10:30'
GROUP BY 1, 2
