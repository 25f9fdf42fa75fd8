-- uses: landed
SELECT
    date_trunc('minute', time) AS minute,
    count(*) AS rows_ingested,
    count(DISTINCT name) AS distinct_metrics
FROM landed
WHERE date >= DATE '2024-01-30' AND time >= TIMESTAMP '2024-01-30 23:55:30'
GROUP BY 1
