-- uses: landed
WITH tagged AS (
    SELECT
        gpu_uuid,
        cloud AS own_cloud,
        region AS own_region,
        try_cast(resource.attributes AS JSON) ->> '$."cloud.provider"' AS tag_cloud,
        try_cast(resource.attributes AS JSON) ->> '$."cloud.region"' AS tag_region
    FROM landed
    WHERE gauge IS NOT NULL
)
SELECT
    coalesce(own_cloud, tag_cloud) AS cloud,
    coalesce(own_region, tag_region) AS region,
    count(*) AS row_count,
    count(tag_cloud) FILTER (own_cloud IS NULL) AS cloud_filled,
    count(tag_region) FILTER (own_region IS NULL) AS region_filled,
    count(DISTINCT gpu_uuid) AS gpus
FROM tagged
GROUP BY ALL
