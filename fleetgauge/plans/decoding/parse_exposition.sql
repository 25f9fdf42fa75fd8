-- uses: sample_lines
SELECT
    scrape_id,
    line_no,
    CASE WHEN name IS NULL THEN 'malformed' WHEN isfinite(s.value) THEN 'ok' ELSE 'non_finite' END
        AS status,
    name,
    if(isfinite(s.value), s.value, NULL) AS value,
    time,
    help,
    type,
    len(s.labels)::INT AS label_count,
    if(
        len(s.labels) = 0,
        '',
        array_to_string(list_transform(list_sort(s.labels), lambda e: e.key || '=' || e.value), '|')
    ) AS labels
FROM sample_lines s
