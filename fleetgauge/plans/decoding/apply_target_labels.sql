-- uses: scrape_outcomes
WITH keyed AS (
    SELECT
        job,
        instance,
        labels,
        added,
        list_transform(added, lambda e: e.key) AS winners,
        list_transform(labels || added, lambda e: e.key) AS taken
    FROM scrape_outcomes
    WHERE name IS NOT NULL
),
merged AS (
    SELECT job, instance, unnest(added || list_transform(labels, lambda e: {
        'key': if(
            list_contains(winners, e.key),
            list_filter(
                list_transform(range(1, len(taken) + 1), lambda n: repeat('exported_', n) || e.key),
                lambda candidate: NOT list_contains(taken, candidate)
            )[1],
            e.key
        ),
        'value': e.value
    })) AS entry
    FROM keyed
)
SELECT job, instance, entry.key AS label_key, entry.value AS label_value, count(*) AS samples
FROM merged
GROUP BY ALL
