-- The metrics table with UTC times, finite values and the labels as columns.
SELECT
    * REPLACE (make_timestamp(epoch_us(time)) AS time),
    if(isfinite(gauge.value), gauge.value, NULL) AS value,
    if(gauge IS NOT NULL, value, if(isfinite(sum.value), sum.value, NULL)) AS point_value,
    CASE
        WHEN gauge IS NOT NULL THEN gauge.attributes
        WHEN sum IS NOT NULL THEN sum.attributes
        WHEN histogram IS NOT NULL THEN histogram.attributes
        WHEN exponential_histogram IS NOT NULL THEN exponential_histogram.attributes
        ELSE summary.attributes
    END AS point_attributes,
    labels ->> 'Hostname' AS host,
    labels ->> 'cloud_provider' AS cloud,
    labels ->> 'cloud_region' AS region,
    labels ->> 'gpu' AS gpu_idx,
    labels ->> 'uuid' AS gpu_uuid
FROM (SELECT *, try_cast(gauge.attributes AS JSON) AS labels FROM otel_metrics)
