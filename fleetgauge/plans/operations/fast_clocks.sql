-- uses: otlp_points, request_documents
WITH leads AS (
    SELECT
        service_name,
        (list_filter(
            json_extract(resource, '$.attributes[*]'),
            lambda a: (a ->> 'key') = 'service.instance.id'
        )[-1] ->> '$.value.*')[1] AS instance,
        (time_unix_nano // 1000 - epoch_us(received_at)) / 1e6 AS ahead
    FROM otlp_points
    JOIN request_documents USING (request_id)
    WHERE time_unix_nano > 0
)
SELECT
    service_name,
    instance,
    count(*) AS points,
    count(*) FILTER (ahead > 0) AS future_points,
    max(ahead) AS max_ahead_s
FROM leads
GROUP BY ALL
HAVING future_points > 0
