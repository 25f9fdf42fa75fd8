-- uses: landed
SELECT
    date_trunc('minute', time) AS minute,
    name,
    count(DISTINCT (record_id, time)) FILTER (record_id IS NOT NULL)
        + count(*) FILTER (record_id IS NULL) AS row_count,
    count(*) FILTER (record_id IS NULL) AS rows_without_id
FROM landed
WHERE time IS NOT NULL
GROUP BY ALL
