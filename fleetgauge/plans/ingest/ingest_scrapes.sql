-- uses: landed_scrapes
SELECT
    instance,
    time,
    time::DATE AS date,
    'gpu-fleet' AS service_name,
    name,
    help AS description,
    if(type = 'counter', 'sum', 'gauge') AS metric_type,
    value,
    host,
    cloud,
    region,
    gpu_uuid
FROM landed_scrapes
