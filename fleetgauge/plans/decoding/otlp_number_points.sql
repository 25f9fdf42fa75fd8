-- uses: otlp_points
SELECT
    request_id,
    point_no,
    name,
    metric_type,
    CASE
        WHEN number IS NULL THEN 'absent'
        WHEN isnan(number) THEN 'nan'
        WHEN isinf(number) THEN 'infinite'
        ELSE 'finite'
    END AS value_state,
    if(isfinite(number), number, NULL) AS value,
    coalesce((point ->> 'flags')::INT, 0) AS flags,
    if(metric_type = 'sum', p.temporality, NULL) AS temporality,
    if(metric_type = 'sum', p.is_monotonic, NULL) AS is_monotonic,
    len(point -> '$.exemplars[*]')::INT AS exemplar_count
FROM otlp_points p
WHERE metric_type IN ('gauge', 'sum')
