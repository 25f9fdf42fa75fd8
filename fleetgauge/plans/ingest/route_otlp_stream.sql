-- uses: otlp_records
WITH accepted AS (
    SELECT request_id, table_name FROM otlp_requests
    WHERE table_name IN ('ops.fleet.prod_otel_metrics', 'ops.fleet.stage_otel_metrics')
)
SELECT
    table_name, service_name, outcome, count(*) AS records, max(landed_time) AS last_time_unix_nano
FROM (
    SELECT table_name, service_name, outcome, landed_time
    FROM accepted JOIN otlp_records USING (request_id)
    UNION ALL
    SELECT table_name, NULL, 'not_found', NULL
    FROM otlp_requests ANTI JOIN accepted USING (request_id)
)
GROUP BY ALL
