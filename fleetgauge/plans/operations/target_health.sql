-- uses: sample_lines
WITH attempts AS (
    SELECT
        job,
        instance,
        make_timestamp(epoch_us(scrape_time)) AS time,
        bool_or(scrape_id IN (SELECT scrape_id FROM sample_lines WHERE starts_with(name, 'DCGM_')))
            AS good
    FROM scrapes
    GROUP BY 1, 2, 3
)
SELECT
    job,
    instance,
    count(entry) > 0 AS listed,
    count(time) AS polls,
    count(*) FILTER (good) AS good_polls,
    max(time) FILTER (good) AS last_good_time,
    CASE
        WHEN count(time) = 0 THEN 'never_polled'
        WHEN arg_max(good, time) AND max(time) >= TIMESTAMP '2024-01-31 00:05:30' THEN 'up'
        ELSE 'down'
    END AS status
FROM attempts
FULL JOIN (SELECT DISTINCT job, instance, true AS entry FROM scrape_targets) USING (job, instance)
GROUP BY job, instance
