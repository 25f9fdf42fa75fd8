-- uses: scrape_outcomes
WITH sent AS (
    SELECT
        *,
        outcome = 'landed' AS lands,
        list_filter(added || labels, lambda e: e.key = 'uuid')[1].value AS gpu_uuid,
        time_bucket(INTERVAL 10 SECOND, scrape_time) AS slot_start,
        row_number() OVER (PARTITION BY collector_id, slot_start ORDER BY scrape_id, line_no) AS nth
    FROM scrape_outcomes
    WHERE outcome IN ('landed', 'non_finite')
)
SELECT
    cloud_provider AS cloud,
    cloud_region AS region,
    name,
    count(DISTINCT (collector_id, slot_start, (nth - 1) // 2000)) AS requests,
    count(*) AS sent_points,
    count(*) FILTER (NOT lands) AS rejected_points,
    count(*) FILTER (lands) AS landed_rows,
    count(DISTINCT gpu_uuid) FILTER (lands) AS gpus,
    sum(value) FILTER (lands) AS value_sum,
    max(time) FILTER (lands) AS last_time
FROM sent
LEFT JOIN collectors USING (collector_id)
GROUP BY ALL
