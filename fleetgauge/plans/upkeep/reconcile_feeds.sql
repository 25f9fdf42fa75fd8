-- uses: landed, standby
WITH ours AS (
    SELECT record_id, name, max(point_value) AS value
    FROM landed
    WHERE record_id IS NOT NULL
    GROUP BY ALL
),
theirs AS (
    SELECT record_id, name, max(point_value) AS value
    FROM standby
    WHERE record_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    coalesce(ours.name, theirs.name) AS name,
    CASE
        WHEN theirs.record_id IS NULL THEN 'main_only'
        WHEN ours.record_id IS NULL THEN 'replica_only'
        WHEN ours.value IS NOT DISTINCT FROM theirs.value THEN 'same'
        ELSE 'differs'
    END AS status,
    count(*) AS records,
    nullif(max(abs(ours.value - theirs.value)), 0) AS max_difference
FROM ours
FULL JOIN theirs ON ours.record_id = theirs.record_id AND ours.name IS NOT DISTINCT FROM theirs.name
GROUP BY 1, 2
