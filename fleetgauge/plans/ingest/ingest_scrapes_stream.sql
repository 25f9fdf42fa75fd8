-- uses: scrape_outcomes
SELECT
    instance,
    outcome,
    count(*) AS lines,
    sum(value) FILTER (outcome = 'landed') AS value_sum,
    min(time) FILTER (outcome = 'landed') AS first_time,
    max(time) FILTER (outcome = 'landed') AS last_time
FROM scrape_outcomes
GROUP BY ALL
