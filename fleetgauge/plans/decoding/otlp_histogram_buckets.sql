-- uses: otlp_points
SELECT
    request_id,
    point_no,
    i::INT AS bucket_no,
    name,
    if(i > 1, bounds[i - 1], NULL) AS lower_bound,
    bounds[i] AS upper_bound,
    counts[i] AS bucket_count,
    list_sum(counts[1:i])::BIGINT AS running_count,
    if(isfinite(p.point_sum), p.point_sum, NULL) AS point_sum,
    if(isfinite(smallest), smallest, NULL) AS point_min,
    if(isfinite(largest), largest, NULL) AS point_max,
    temporality
FROM (
    SELECT
        *,
        (point ->> 'min')::DOUBLE AS smallest,
        (point ->> 'max')::DOUBLE AS largest,
        generate_subscripts(counts, 1) AS i
    FROM otlp_points
    WHERE metric_type = 'histogram' AND adds_up
) p
