-- uses: landed
SELECT
    date_trunc('minute', time) AS minute,
    count(*) AS rows_ingested,
    count(DISTINCT name) AS distinct_metrics
FROM landed
WHERE time IS NOT NULL
GROUP BY ALL
