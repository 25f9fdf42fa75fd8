-- uses: otlp_points
WITH entries AS (
    SELECT *, unnest(if(len(listed) = 0, [0], range(1, len(listed) + 1))) AS i
    FROM (SELECT *, point -> '$.quantileValues[*]' AS listed FROM otlp_points)
    WHERE metric_type = 'summary'
),
numbers AS (
    SELECT
        *,
        coalesce((listed[i] ->> 'quantile')::DOUBLE, 0) AS q,
        coalesce((listed[i] ->> 'value')::DOUBLE, 0) AS v
    FROM entries
)
SELECT
    request_id,
    point_no,
    i::INT AS entry_no,
    name,
    point_count,
    if(isfinite(numbers.point_sum), numbers.point_sum, NULL) AS point_sum,
    if(i > 0 AND isfinite(q), q, NULL) AS quantile,
    if(i > 0 AND isfinite(v), v, NULL) AS value
FROM numbers
