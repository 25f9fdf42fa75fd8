-- uses: landed
SELECT
    date_trunc('second', time) AS second_start,
    row_number() OVER (
        PARTITION BY date_trunc('second', time)
        ORDER BY
            time, record_id NULLS FIRST, name NULLS FIRST, service_name NULLS FIRST,
            point_value NULLS FIRST
    ) AS position,
    time,
    record_id,
    name,
    service_name,
    point_value AS value
FROM landed
WHERE time IS NOT NULL
QUALIFY position <= 5 OR position % 200 = 5
