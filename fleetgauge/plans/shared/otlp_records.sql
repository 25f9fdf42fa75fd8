-- What ingest makes of a request that reaches a table: its datapoints, or one malformed record.
-- uses: otlp_points, request_documents
SELECT
    request_id,
    service_name,
    outcome,
    if(outcome = 'landed', time_unix_nano, NULL) AS landed_time,
    if(outcome = 'landed' AND metric_type IN ('gauge', 'sum'), number, NULL) AS landed_value
FROM otlp_points
UNION ALL
SELECT request_id, NULL, 'malformed', NULL, NULL FROM request_documents WHERE document IS NULL
