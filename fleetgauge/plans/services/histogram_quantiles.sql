-- uses: series_rows
WITH kept AS (
    SELECT
        service_name, name, histogram.bucket_counts AS counts, histogram.explicit_bounds AS bounds
    FROM series_rows
    WHERE gauge IS NULL AND sum IS NULL
        AND histogram.aggregation_temporality IN ('DELTA', 'CUMULATIVE')
        AND len(bounds) > 0 AND len(counts) = len(bounds) + 1 AND list_sum(counts) = histogram.count
        AND list_count(counts) = len(counts) AND list_count(bounds) = len(bounds)
    QUALIFY row_number() OVER (
        PARTITION BY
            service_name, name, resource_key, point_key, histogram.aggregation_temporality,
            if(histogram.aggregation_temporality = 'DELTA', epoch_us(time), start_time_unix_nano)
        ORDER BY time DESC, histogram.count DESC, counts DESC, bounds DESC
    ) = 1
),
buckets AS (
    SELECT
        service_name,
        name,
        dense_rank() OVER (PARTITION BY service_name, name ORDER BY bounds)::INT AS layout_no,
        i,
        if(i = 1, least(0, bounds[1]), bounds[i - 1]) AS low,
        bounds[least(i, len(bounds))] AS high,
        sum(counts[i]) AS n,
        sum(n) OVER (PARTITION BY service_name, name, bounds ORDER BY i) AS running,
        sum(n) OVER (PARTITION BY service_name, name, bounds) AS total
    FROM (SELECT *, generate_subscripts(counts, 1) AS i FROM kept)
    GROUP BY service_name, name, bounds, i
),
estimates AS (
    SELECT
        *,
        low + (high - low) * (p * total - running + n) / n AS interpolated,
        if(total > 0 AND running >= p * total, interpolated, NULL) AS estimate
    FROM (SELECT *, unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS p FROM buckets)
)
SELECT
    service_name,
    name,
    layout_no,
    total::BIGINT AS observations,
    arg_min(estimate, i) FILTER (p = 0.5) AS p50,
    arg_min(estimate, i) FILTER (p = 0.95) AS p95,
    arg_min(estimate, i) FILTER (p = 0.99) AS p99
FROM estimates
GROUP BY ALL
