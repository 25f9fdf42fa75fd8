-- The standby feed, prepared like `landed`.
SELECT
    record_id,
    make_timestamp(epoch_us(time)) AS time,
    date,
    service_name,
    name,
    if(isfinite(gauge.value), gauge.value, NULL) AS value,
    if(gauge IS NOT NULL, value, if(isfinite(sum.value), sum.value, NULL)) AS point_value,
    try_cast(gauge.attributes AS JSON) ->> 'Hostname' AS host,
    try_cast(gauge.attributes AS JSON) ->> 'uuid' AS gpu_uuid
FROM replica_metrics
