-- uses: landed, standby
SELECT
    date,
    date_trunc('hour', time) AS hour,
    service_name,
    count(*) AS row_count,
    count(DISTINCT record_id) AS record_ids,
    sum(value) AS value_sum
FROM (FROM landed UNION ALL BY NAME FROM standby)
GROUP BY ALL
