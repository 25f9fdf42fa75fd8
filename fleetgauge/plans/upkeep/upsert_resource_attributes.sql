WITH tagged AS (
    SELECT service_name AS old_service_name, unnest(map_entries(map_concat(
        try_cast(try_cast(resource.attributes AS JSON) AS MAP(TEXT, JSON)),
        MAP {'service.name': '"gpu-fleet"'::JSON, 'service.namespace': '"fleet.metrics"'::JSON}
    ))) AS entry
    FROM otel_metrics
),
typed AS (
    SELECT
        old_service_name,
        entry.key AS attribute_key,
        CASE coalesce(json_type(entry.value), 'NULL')
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            WHEN 'NULL' THEN 'null'
            ELSE 'number'
        END AS value_type,
        entry.value ->> '$' AS text
    FROM tagged
)
SELECT
    old_service_name,
    attribute_key,
    value_type,
    'gpu-fleet' AS service_name,
    count(*) AS row_count,
    if(value_type = 'string', count(DISTINCT text), NULL) AS distinct_values,
    if(value_type = 'string', min(text), NULL) AS least_value
FROM typed
GROUP BY 1, 2, 3
