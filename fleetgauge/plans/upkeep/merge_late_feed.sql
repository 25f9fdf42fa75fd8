-- uses: landed, standby
WITH inserted AS (
    SELECT date, name, point_value
    FROM standby
    ANTI JOIN landed USING (record_id)
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY time DESC, name DESC, point_value DESC, date DESC
    ) = 1
)
SELECT
    date,
    name,
    count(*) AS row_count,
    count(*) FILTER (is_new) AS inserted_rows,
    sum(point_value) FILTER (is_new) AS inserted_value_sum
FROM (
    SELECT date, name, point_value, false AS is_new FROM landed
    UNION ALL
    SELECT date, name, point_value, true FROM inserted
)
GROUP BY ALL
