-- uses: otlp_points, request_documents
SELECT
    service_name,
    metric_type,
    outcome,
    count(*) AS records,
    max(time_unix_nano) FILTER (outcome = 'landed') AS last_time_unix_nano
FROM (
    SELECT service_name, metric_type, outcome, time_unix_nano FROM otlp_points
    UNION ALL
    SELECT NULL, NULL, 'malformed', NULL FROM request_documents WHERE document IS NULL
)
GROUP BY ALL
