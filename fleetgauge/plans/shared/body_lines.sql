-- Every line of every scrape, without the blanks around it.
SELECT
    scrape_id,
    collector_id,
    job,
    instance,
    make_timestamp(epoch_us(scrape_time)) AS scrape_time,
    generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no,
    trim(unnest(string_split(body, chr(10))), ' ' || chr(9)) AS line
FROM scrapes
