-- uses: landed
SELECT
    try_cast(resource.attributes AS JSON) ->> '$."service.instance.id"' AS instance,
    count(*) AS row_count,
    count(*) - count(gpu_uuid) AS without_gpu_uuid,
    count(*) - count(host) AS without_host,
    count(*) - count(cloud) AS without_cloud,
    count(*) - count(region) AS without_region
FROM landed
WHERE starts_with(name, 'DCGM_') AND gauge IS NOT NULL
GROUP BY ALL
HAVING without_gpu_uuid + without_host + without_cloud + without_region > 0
