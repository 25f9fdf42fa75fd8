-- uses: otlp_points
WITH RECURSIVE nodes (level, path, node, n) AS (
    SELECT level, '', json_object('kvlistValue', json_object('values', pairs)), count(*)
    FROM (
        SELECT
            unnest(['resource', 'scope', 'metadata', 'point']) AS level,
            unnest([
                (resource -> 'attributes'), (scope -> 'attributes'),
                metadata, (point -> 'attributes')
            ]) AS pairs
        FROM otlp_points
    )
    GROUP BY level, pairs
    UNION ALL
    SELECT level, path || '/' || child.step, child.node, n
    FROM (
        SELECT level, path, n, unnest(
            list_transform(
                json_extract(node, '$.arrayValue.values[*]'), lambda v: {'step': '[]', 'node': v}
            )
            || list_transform(
                list_filter(
                    json_extract(node, '$.kvlistValue.values[*]'),
                    lambda pair, i: NOT list_contains(
                        (node ->> '$.kvlistValue.values[*].key')[i + 1:], pair ->> 'key'
                    )
                ),
                lambda pair: {'step': pair ->> 'key', 'node': json_extract(pair, 'value')}
            )
        ) AS child
        FROM nodes
    )
)
SELECT
    level,
    nodes.path[2:] AS path,
    CASE
        WHEN coalesce(node ->> 'stringValue', node ->> 'bytesValue') IS NOT NULL THEN 'string'
        WHEN (node ->> 'intValue') IS NOT NULL THEN 'int'
        WHEN (node ->> 'doubleValue') IS NOT NULL THEN 'double'
        WHEN (node ->> 'boolValue') IS NOT NULL THEN 'bool'
        ELSE 'null'
    END AS value_type,
    sum(n)::BIGINT AS leaves,
    max((node ->> 'intValue')::BIGINT) AS max_int
FROM nodes
WHERE coalesce(node ->> 'arrayValue', node ->> 'kvlistValue') IS NULL
GROUP BY 1, 2, 3
