-- uses: landed
SELECT record_id, time, name, point_value AS value
FROM landed
QUALIFY record_id IS NULL OR row_number() OVER (
    PARTITION BY record_id ORDER BY time DESC, name DESC, point_value DESC
) = 1
