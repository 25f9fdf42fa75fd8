-- uses: both_feeds
SELECT
    date,
    name,
    count(*) FILTER (is_main) AS main_rows,
    count(*) FILTER (NOT is_main) AS replica_rows,
    count(*) AS row_count,
    count(DISTINCT record_id) AS record_ids,
    max(time) AS last_time
FROM both_feeds
GROUP BY ALL
