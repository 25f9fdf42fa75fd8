-- uses: landed
WITH sightings AS (
    SELECT gpu_uuid, time, host, gpu_idx, cloud, region, [host, gpu_idx, cloud, region] AS place
    FROM landed
    WHERE time IS NOT NULL AND gpu_uuid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gpu_uuid, time ORDER BY host DESC, gpu_idx DESC, cloud DESC, region DESC
    ) = 1
),
moves AS (
    SELECT *, place IS DISTINCT FROM lag(place) OVER (PARTITION BY gpu_uuid ORDER BY time) AS moved
    FROM sightings
)
SELECT
    gpu_uuid,
    min(time) AS valid_from,
    lead(min(time)) OVER (PARTITION BY gpu_uuid ORDER BY stay) AS valid_to,
    max(time) AS last_seen,
    host,
    gpu_idx,
    cloud,
    region
FROM (SELECT *, sum(moved::INT) OVER (PARTITION BY gpu_uuid ORDER BY time) AS stay FROM moves)
GROUP BY gpu_uuid, stay, host, gpu_idx, cloud, region
