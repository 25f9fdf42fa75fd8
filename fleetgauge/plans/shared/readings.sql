-- The greatest finite value per GPU, metric and time, with the host of the row that gave it.
-- uses: landed
SELECT gpu_uuid, name, time, value, host
FROM landed
WHERE gpu_uuid IS NOT NULL AND time IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY gpu_uuid, name, time ORDER BY value DESC, host DESC NULLS LAST
) = 1
