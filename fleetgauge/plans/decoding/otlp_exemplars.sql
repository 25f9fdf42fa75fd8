-- uses: otlp_points
WITH entries AS (
    SELECT
        request_id, point_no, name, metric_type,
        unnest(listed) AS e, generate_subscripts(listed, 1) AS i
    FROM (SELECT *, point -> '$.exemplars[*]' AS listed FROM otlp_points)
    WHERE metric_type <> 'summary'
)
SELECT
    request_id,
    point_no,
    i::INT AS exemplar_no,
    name,
    metric_type,
    (e ->> 'timeUnixNano')::BIGINT AS time_unix_nano,
    if(isfinite(number), number, NULL) AS value,
    e ->> 'traceId' AS trace_id,
    e ->> 'spanId' AS span_id,
    list_unique(e ->> '$.filteredAttributes[*].key')::INT AS attribute_count
FROM (SELECT *, coalesce(e ->> 'asDouble', e ->> 'asInt')::DOUBLE AS number FROM entries)
