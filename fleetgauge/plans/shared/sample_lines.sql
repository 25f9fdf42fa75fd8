-- Every sample line in its parts. A malformed one has a null name and no other parts.
-- uses: body_lines
WITH comments AS (
    SELECT scrape_id, part.keyword, part.name, arg_min(part.text, line_no) AS text
    FROM (
        SELECT scrape_id, line_no, regexp_extract(
            line, '(?s)^#[ \t]+(HELP|TYPE)[ \t]+([^ \t]+)[ \t]+(.+)$', ['keyword', 'name', 'text']
        ) AS part
        FROM body_lines
        WHERE line LIKE '#%'
    )
    GROUP BY ALL
),
cut AS (
    SELECT
        *,
        regexp_extract(
            line,
            '(?s)^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{(.*)\})?[ \t]+'
            || '([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]Inf)(?:[ \t]+(\d{1,13}))?$',
            ['name', 'braces', 'value', 'millis']
        ) AS part,
        regexp_extract_all(part['braces'], '(?s)[a-zA-Z_]\w*="(?:[^"\\]|\\.)*"') AS pairs,
        regexp_replace(part['braces'], '(?s)[a-zA-Z_]\w*="(?:[^"\\]|\\.)*"', chr(10), 'g') AS frame
    FROM body_lines
    WHERE line <> '' AND line NOT LIKE '#%'
),
sound AS (
    SELECT
        scrape_id,
        line_no,
        part.name AS name,
        try_cast(part.value AS DOUBLE) AS value,
        coalesce(epoch_ms(try_cast(part.millis AS BIGINT)), scrape_time) AS time,
        list_transform(pairs, lambda pair: {
            'key': split_part(pair, '=', 1),
            'value': array_to_string(list_transform(
                regexp_extract_all(pair[strpos(pair, '=') + 2:-2], '(?s)\\.|[^\\]+'),
                lambda piece: CASE piece
                    WHEN '\\' THEN '\' WHEN '\"' THEN '"' WHEN '\n' THEN chr(10) ELSE piece
                END
            ) || [''], '')
        }) AS labels
    FROM cut
    WHERE part.name <> ''
        AND regexp_full_match(regexp_replace(frame, '[ \t]', '', 'g'), '(\n,)*\n?')
        AND list_unique(list_transform(pairs, lambda pair: split_part(pair, '=', 1))) = len(pairs)
)
SELECT
    cut.scrape_id,
    collector_id,
    job,
    instance,
    scrape_time,
    cut.line_no,
    sound.name,
    sound.value,
    sound.time,
    sound.labels,
    help.text AS help,
    CASE
        WHEN sound.name IS NULL THEN NULL
        WHEN own.text IS NOT NULL THEN own.text
        WHEN stem.text IN ('histogram', 'summary') THEN stem.text
        ELSE 'untyped'
    END AS type
FROM cut
LEFT JOIN sound ON sound.scrape_id = cut.scrape_id AND sound.line_no = cut.line_no
LEFT JOIN (FROM comments WHERE keyword = 'HELP') help
    ON help.scrape_id = cut.scrape_id AND help.name = sound.name
LEFT JOIN (FROM comments WHERE keyword = 'TYPE') own
    ON own.scrape_id = cut.scrape_id AND own.name = sound.name
LEFT JOIN (FROM comments WHERE keyword = 'TYPE') stem
    ON stem.scrape_id = cut.scrape_id
    AND stem.name = regexp_replace(sound.name, '_(bucket|sum|count)$', '')
