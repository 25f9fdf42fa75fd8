-- uses: request_documents, otlp_points
WITH sent AS (
    SELECT collector_id, count(*) AS requests, count(payload) FILTER (nth > 1) AS retries
    FROM (
        SELECT *, row_number() OVER (PARTITION BY payload ORDER BY request_id) AS nth
        FROM otlp_requests
    )
    GROUP BY ALL
),
lags AS (
    SELECT collector_id, (epoch_us(received_at) - time_unix_nano // 1000) / 1e6 AS lag
    FROM otlp_points
    JOIN request_documents USING (request_id)
    WHERE time_unix_nano > 0
)
SELECT
    collector_id,
    collector_name,
    requests,
    retries,
    count(lag) AS points,
    count(*) FILTER (lag > 120) AS late_points,
    quantile_cont(lag, 0.5) AS lag_p50_s,
    quantile_cont(lag, 0.99) AS lag_p99_s,
    max(lag) AS lag_max_s
FROM sent
LEFT JOIN collectors USING (collector_id)
LEFT JOIN lags USING (collector_id)
GROUP BY ALL
