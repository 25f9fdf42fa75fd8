-- uses: series_rows
WITH kept AS (
    SELECT service_name, name, h
    FROM (SELECT *, exponential_histogram AS h FROM series_rows)
    WHERE gauge IS NULL AND sum IS NULL AND histogram IS NULL
        AND h.scale IS NOT NULL AND h.aggregation_temporality IN ('DELTA', 'CUMULATIVE')
    QUALIFY row_number() OVER (
        PARTITION BY
            service_name, name, resource_key, point_key, h.aggregation_temporality,
            if(h.aggregation_temporality = 'DELTA', epoch_us(time), start_time_unix_nano)
        ORDER BY
            time DESC, h.count DESC, h.scale DESC, h.zero_count DESC,
            h.positive_bucket DESC, h.negative_bucket DESC
    ) = 1
),
sides AS (
    SELECT
        service_name,
        name,
        scale,
        pow(2, h.scale - scale) AS merged,
        unnest(['positive', 'negative', 'zero']) AS side,
        unnest([h.positive_bucket.offset, h.negative_bucket.offset, 0]) AS first_index,
        unnest([h.positive_bucket.bucket_counts, h.negative_bucket.bucket_counts, [h.zero_count]])
            AS counts
    FROM (SELECT *, min(h.scale) OVER (PARTITION BY service_name, name) AS scale FROM kept)
)
SELECT
    service_name,
    name,
    side,
    floor((coalesce(first_index, 0) + i - 1) / merged)::INT AS bucket_index,
    scale,
    sum(counts[i])::BIGINT AS bucket_count
FROM (SELECT *, generate_subscripts(counts, 1) AS i FROM sides)
GROUP BY ALL
HAVING bucket_count > 0
