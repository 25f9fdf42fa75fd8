-- uses: otlp_records
WITH addressed AS (
    SELECT
        request_id,
        if(
            table_name IN ('ops.fleet.prod_otel_metric', 'OPS.Fleet.prod_otel_metrics'),
            'ops.fleet.prod_otel_metrics',
            table_name
        ) AS meant,
        (table_name = 'ops.fleet.prod_otel_metrics') IS TRUE AS at_first,
        (meant IN ('ops.fleet.prod_otel_metrics', 'ops.fleet.stage_otel_metrics')) IS TRUE
            AS at_last
    FROM otlp_requests
)
SELECT
    meant AS table_name,
    outcome,
    count(*) FILTER (at_first) AS records_before,
    count(*) FILTER (at_last) AS records_after,
    sum(landed_value) AS value_sum
FROM (
    SELECT meant, outcome, at_first, at_last, landed_value
    FROM addressed JOIN otlp_records USING (request_id)
    UNION ALL
    SELECT meant, 'not_found', NOT at_first, NOT at_last, NULL FROM addressed
)
WHERE at_first OR at_last
GROUP BY ALL
