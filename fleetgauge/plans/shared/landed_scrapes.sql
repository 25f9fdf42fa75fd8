-- The sample lines that land, with the labels that win.
-- uses: scrape_outcomes
SELECT
    *,
    list_filter(added || labels, lambda e: e.key = 'Hostname')[1].value AS host,
    list_filter(added || labels, lambda e: e.key = 'cloud_provider')[1].value AS cloud,
    list_filter(added || labels, lambda e: e.key = 'cloud_region')[1].value AS region,
    list_filter(added || labels, lambda e: e.key = 'uuid')[1].value AS gpu_uuid
FROM scrape_outcomes
WHERE outcome = 'landed'
