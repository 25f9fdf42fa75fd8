-- uses: landed
WITH shapes AS (
    SELECT
        *,
        list_filter(
            [
                if(gauge IS NULL, NULL, 'gauge'),
                if(sum IS NULL, NULL, 'sum'),
                if(histogram IS NULL, NULL, 'histogram'),
                if(exponential_histogram IS NULL, NULL, 'exponential_histogram'),
                if(summary IS NULL, NULL, 'summary')
            ],
            lambda kind: kind IS NOT NULL
        ) AS kinds,
        coalesce(histogram.bucket_counts, []) AS counts,
        coalesce(histogram.explicit_bounds, []) AS bounds
    FROM landed
)
SELECT
    record_id,
    time,
    name,
    metric_type,
    CASE
        WHEN coalesce(name, '') = '' THEN 'missing_name'
        WHEN time IS NULL THEN 'missing_time'
        WHEN date IS DISTINCT FROM time::DATE THEN 'date_mismatch'
        WHEN len(kinds) <> 1 OR metric_type IS DISTINCT FROM kinds[1] THEN 'kind_mismatch'
        WHEN len(counts) + len(bounds) > 0 AND NOT coalesce(
            len(counts) = len(bounds) + 1 AND list_sum(counts) = histogram.count
            AND list_count(counts) = len(counts) AND list_count(bounds) = len(bounds),
            false
        ) THEN 'bucket_mismatch'
        WHEN NOT isfinite(gauge.value) OR NOT isfinite(sum.value) THEN 'non_finite'
    END AS reject_reason
FROM shapes
WHERE reject_reason IS NOT NULL
