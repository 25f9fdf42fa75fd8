-- uses: scrape_outcomes
WITH numbered AS (
    SELECT
        *,
        time_bucket(INTERVAL 5 SECOND, scrape_time) AS slot_start,
        row_number() OVER (PARTITION BY collector_id, slot_start ORDER BY scrape_id, line_no) AS nth
    FROM scrape_outcomes
    WHERE outcome IN ('landed', 'non_finite')
)
SELECT
    collector_id,
    slot_start,
    ((nth - 1) // 500 + 1)::INT AS batch_no,
    count(*) AS points,
    count(DISTINCT instance) AS instances,
    count(DISTINCT name) AS metric_names,
    sum(value) FILTER (isfinite(value)) AS value_sum,
    cloud_provider AS cloud,
    cloud_region AS region
FROM numbered
LEFT JOIN collectors USING (collector_id)
GROUP BY ALL
