-- Every datapoint as JSON, with the fields of its parents and what ingest does with it.
-- uses: request_documents
WITH resources AS (
    SELECT request_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS resource_no
    FROM (SELECT request_id, document -> '$.resourceMetrics[*]' AS entries FROM request_documents)
),
scopes AS (
    SELECT
        * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS scope_no
    FROM (
        SELECT
            * EXCLUDE (entry),
            entry -> 'resource' AS resource,
            entry ->> 'schemaUrl' AS resource_schema_url,
            list_filter(
                json_extract(entry, '$.resource.attributes[*]'),
                lambda a: (a ->> 'key') = 'service.name'
            )[-1] ->> '$.value.*' AS service_names,
            entry -> '$.scopeMetrics[*]' AS entries
        FROM resources
    )
),
metrics AS (
    SELECT
        * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS metric_no
    FROM (
        SELECT
            * EXCLUDE (entry),
            entry -> 'scope' AS scope,
            entry ->> 'schemaUrl' AS metric_schema_url,
            entry -> '$.metrics[*]' AS entries
        FROM scopes
    )
),
kinds AS (
    SELECT
        * EXCLUDE (entry),
        entry ->> 'name' AS name,
        entry ->> 'description' AS description,
        entry ->> 'unit' AS unit,
        entry -> 'metadata' AS metadata,
        list_filter(
            ['gauge', 'sum', 'histogram', 'exponentialHistogram', 'summary'],
            lambda kind: json_type(entry, kind) = 'OBJECT'
        )[1] AS wire_kind,
        entry -> wire_kind AS body
    FROM metrics
),
points AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS point, generate_subscripts(entries, 1) AS own_no
    FROM (
        SELECT
            * EXCLUDE (body),
            CASE body ->> 'aggregationTemporality'
                WHEN '1' THEN 'DELTA' WHEN '2' THEN 'CUMULATIVE' ELSE 'UNSPECIFIED'
            END AS temporality,
            coalesce((body ->> 'isMonotonic') = 'true', false) AS is_monotonic,
            body -> '$.dataPoints[*]' AS entries
        FROM kinds
    )
)
SELECT
    *,
    row_number() OVER (
        PARTITION BY request_id ORDER BY resource_no, scope_no, metric_no, own_no
    )::INT AS point_no,
    service_names[1] AS service_name,
    replace(wire_kind, 'Histogram', '_histogram') AS metric_type,
    (point ->> 'timeUnixNano')::BIGINT AS time_unix_nano,
    coalesce(point ->> 'asDouble', point ->> 'asInt')::DOUBLE AS number,
    coalesce((point ->> 'count')::BIGINT, 0) AS point_count,
    (point ->> 'sum')::DOUBLE AS point_sum,
    (point ->> '$.bucketCounts[*]')::BIGINT[] AS counts,
    (point ->> '$.explicitBounds[*]')::DOUBLE[] AS bounds,
    coalesce(len(counts) = len(bounds) + 1 AND list_sum(counts) = point_count, false) AS adds_up,
    CASE
        WHEN coalesce(name, '') = '' THEN 'missing_name'
        WHEN coalesce(time_unix_nano, 0) <= 0 THEN 'missing_time'
        WHEN wire_kind = 'histogram' AND NOT adds_up AND len(counts) + len(bounds) > 0
            THEN 'bucket_mismatch'
        WHEN wire_kind IN ('gauge', 'sum') AND NOT isfinite(number) THEN 'non_finite'
        ELSE 'landed'
    END AS outcome
FROM points
