-- uses: landed
SELECT time, service_name, name, value, host, cloud, region, gpu_idx
FROM landed
WHERE date = DATE '2024-01-31'
ORDER BY time DESC, name, host, gpu_idx, record_id, service_name, value, cloud, region
LIMIT 20
