-- uses: otlp_points, request_documents
WITH addressed AS (
    SELECT
        *,
        table_name IN ('ops.fleet.prod_otel_metrics', 'ops.fleet.stage_otel_metrics') AS accepted
    FROM request_documents
)
SELECT
    table_name,
    if(accepted, 'accepted', 'not_found') AS status,
    count(DISTINCT request_id) AS requests,
    count(*) FILTER (document IS NULL) AS malformed_requests,
    count(point_no) AS datapoints,
    count(*) FILTER (accepted AND outcome = 'landed') AS landed_rows
FROM addressed
LEFT JOIN otlp_points USING (request_id)
GROUP BY ALL
