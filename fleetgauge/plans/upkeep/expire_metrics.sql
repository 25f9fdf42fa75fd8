-- uses: landed
SELECT
    if(greatest(date, time::DATE) < DATE '2024-01-30', 'archive', 'live') AS store,
    date,
    name,
    count(*) AS row_count,
    count(DISTINCT record_id) AS record_ids,
    min(time) AS first_time,
    max(time) AS last_time
FROM landed
GROUP BY ALL
