-- What ingest does with each GPU or malformed line, and the labels of the line's target.
-- uses: sample_lines
SELECT
    sample_lines.*,
    coalesce(targets.added, []) AS added,
    CASE
        WHEN name IS NULL THEN 'malformed'
        WHEN type NOT IN ('gauge', 'untyped', 'counter') THEN 'unsupported_type'
        WHEN isfinite(value) THEN 'landed'
        ELSE 'non_finite'
    END AS outcome
FROM sample_lines
LEFT JOIN (
    SELECT DISTINCT ON (job, instance)
        job, instance, list_filter(map_entries(labels), lambda e: e.value IS NOT NULL) AS added
    FROM scrape_targets
) targets USING (job, instance)
WHERE name IS NULL OR starts_with(name, 'DCGM_')
