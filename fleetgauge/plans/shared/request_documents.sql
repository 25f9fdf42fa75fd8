-- Each request with its payload as JSON, which is null if the request is malformed.
SELECT
    * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
    if(
        json_type(parsed) = 'OBJECT'
        AND coalesce(json_type(parsed, '$.resourceMetrics'), 'NULL') IN ('ARRAY', 'NULL'),
        parsed,
        NULL
    ) AS document
FROM (SELECT *, try_cast(payload AS JSON) AS parsed FROM otlp_requests)
