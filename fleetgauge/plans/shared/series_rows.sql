-- `landed` with both attribute sets in a spelling that is equal for equal sets.
-- uses: landed
SELECT
    *,
    if(json_type(resource_json) = 'OBJECT', json_normalize(resource_json), '{}') AS resource_key,
    if(json_type(point_json) = 'OBJECT', json_normalize(point_json), '{}') AS point_key
FROM (
    SELECT
        *,
        try_cast(resource.attributes AS JSON) AS resource_json,
        try_cast(point_attributes AS JSON) AS point_json
    FROM landed
)
