-- uses: otlp_points
SELECT
    request_id,
    point_no,
    service_name,
    coalesce((resource ->> 'droppedAttributesCount')::INT, 0) AS resource_dropped,
    resource_schema_url,
    scope ->> 'name' AS scope_name,
    scope ->> 'version' AS scope_version,
    metric_schema_url,
    name,
    description,
    unit,
    metric_type,
    (point ->> 'startTimeUnixNano')::BIGINT AS start_time_unix_nano,
    time_unix_nano,
    list_unique(point ->> '$.attributes[*].key')::INT AS attribute_count
FROM otlp_points
