-- uses: landed
WITH entries AS (
    SELECT
        name,
        unnest(map_entries(try_cast(try_cast(point_attributes AS JSON) AS MAP(TEXT, JSON))))
            AS entry
    FROM landed
),
frequencies AS (
    SELECT name, entry.key AS label_key, entry.value ->> '$' AS text, count(*) AS n
    FROM entries
    WHERE json_type(entry.value) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
    GROUP BY ALL
)
SELECT
    name,
    label_key,
    sum(n)::BIGINT AS row_count,
    count(*) AS distinct_values,
    first(text ORDER BY n DESC, text) AS top_value,
    max(n) AS top_rows,
    max(length(text))::INT AS max_length
FROM frequencies
GROUP BY ALL
