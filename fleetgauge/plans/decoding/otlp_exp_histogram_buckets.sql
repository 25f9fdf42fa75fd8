-- uses: otlp_points
WITH histograms AS (
    SELECT
        *,
        coalesce((point ->> 'scale')::INT, 0) AS scale,
        coalesce((point ->> 'zeroThreshold')::DOUBLE, 0) AS threshold
    FROM otlp_points
    WHERE metric_type = 'exponential_histogram'
),
sides AS (
    SELECT
        *,
        pow(2, pow(2, -scale)) AS base,
        coalesce((point -> side ->> 'offset')::INT, 0) AS first_index,
        (point -> side ->> '$.bucketCounts[*]')::BIGINT[] AS side_counts
    FROM (SELECT *, unnest(['positive', 'negative']) AS side FROM histograms)
)
SELECT
    request_id,
    point_no,
    side,
    (first_index + i - 1)::INT AS bucket_index,
    name,
    scale,
    point_count,
    if(side = 'positive', pow(base, bucket_index), -pow(base, bucket_index + 1)) AS lower_bound,
    if(side = 'positive', pow(base, bucket_index + 1), -pow(base, bucket_index)) AS upper_bound,
    side_counts[i] AS bucket_count
FROM (SELECT *, generate_subscripts(side_counts, 1) AS i FROM sides)
UNION ALL
SELECT
    request_id, point_no, 'zero', 0, name, scale, point_count, 0 - threshold, threshold,
    coalesce((point ->> 'zeroCount')::BIGINT, 0)
FROM histograms
