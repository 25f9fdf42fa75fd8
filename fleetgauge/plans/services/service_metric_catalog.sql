-- uses: series_rows
SELECT
    service_name,
    name,
    metric_type,
    count(*) AS row_count,
    count(DISTINCT (resource_key, point_key)) AS series,
    min(time) AS first_time,
    max(time) AS last_time,
    max(unit) AS unit
FROM series_rows
WHERE date >= DATE '2024-01-30'
GROUP BY ALL
