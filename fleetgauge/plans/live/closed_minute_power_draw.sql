-- uses: otlp_points, request_documents
WITH power AS (
    SELECT
        time_bucket(INTERVAL 10 MINUTE, received_at) AS batch,
        make_timestamp(time_unix_nano // 1000) AS time,
        date_trunc('minute', time) AS minute,
        list_filter(
            json_extract(point, '$.attributes[*]'), lambda a: (a ->> 'key') = 'cloud_provider'
        )[-1] ->> '$.value.*' AS clouds,
        number
    FROM otlp_points JOIN request_documents USING (request_id)
    WHERE name = 'DCGM_FI_DEV_POWER_USAGE' AND metric_type = 'gauge' AND outcome = 'landed'
),
marked AS (
    SELECT
        *,
        max(time) OVER (ORDER BY batch GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS before,
        max(time) OVER () AS at_last
    FROM power
)
SELECT clouds[1] AS cloud, minute, sum(number) / 1000 AS kilowatts, count(*) AS samples
FROM marked
WHERE minute + INTERVAL 3 MINUTE <= at_last AND (minute + INTERVAL 3 MINUTE <= before) IS NOT TRUE
GROUP BY ALL
