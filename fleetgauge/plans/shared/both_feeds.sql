-- The rows of the main and the standby feed.
-- uses: landed, standby
SELECT true AS is_main, record_id, time, date, name, value, point_value, host, gpu_uuid FROM landed
UNION ALL
SELECT false, record_id, time, date, name, value, point_value, host, gpu_uuid FROM standby
