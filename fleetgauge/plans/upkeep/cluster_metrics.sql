-- uses: landed
SELECT
    date,
    service_name,
    count(*) AS row_count,
    count(DISTINCT record_id) AS record_ids,
    count(DISTINCT host) AS hosts,
    min(time) AS first_time,
    max(time) AS last_time
FROM landed
GROUP BY ALL
