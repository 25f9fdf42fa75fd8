WITH counted AS (
    SELECT count(*) AS row_count, MAP {
        'record_id': count(record_id),
        'time': count(time),
        'date': count(date),
        'service_name': count(service_name),
        'start_time_unix_nano': count(start_time_unix_nano),
        'time_unix_nano': count(time_unix_nano),
        'name': count(name),
        'description': count(description),
        'unit': count(unit),
        'metric_type': count(metric_type),
        'gauge': count(gauge),
        'sum': count(sum),
        'histogram': count(histogram),
        'exponential_histogram': count(exponential_histogram),
        'summary': count(summary),
        'metadata': count(try_cast(metadata AS JSON)),
        'resource': count(resource),
        'resource_schema_url': count(resource_schema_url),
        'instrumentation_scope': count(instrumentation_scope),
        'metric_schema_url': count(metric_schema_url)
    } AS filled
    FROM otel_metrics
)
SELECT
    generate_subscripts(map_keys(filled), 1)::INT AS position,
    unnest(map_keys(filled)) AS column_name,
    row_count,
    unnest(map_values(filled)) AS filled_rows
FROM counted
