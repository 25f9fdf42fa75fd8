-- uses: otlp_points
SELECT
    time_unix_nano,
    make_timestamp(time_unix_nano // 1000) AS time,
    make_timestamp(time_unix_nano // 1000)::DATE AS date,
    service_name,
    scope ->> 'name' AS scope_name,
    name,
    unit,
    metric_type,
    if(metric_type IN ('gauge', 'sum'), number, NULL) AS value,
    if(metric_type IN ('gauge', 'sum'), NULL, p.point_count) AS point_count,
    if(metric_type IN ('gauge', 'sum'), NULL, p.point_sum) AS point_sum,
    (list_filter(
        json_extract(point, '$.attributes[*]'), lambda a: (a ->> 'key') = 'uuid'
    )[-1] ->> '$.value.*')[1] AS gpu_uuid
FROM otlp_points p
WHERE outcome = 'landed'
