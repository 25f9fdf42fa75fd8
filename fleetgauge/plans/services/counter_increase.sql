-- uses: series_rows
WITH kept AS (
    SELECT
        service_name,
        name,
        sum.aggregation_temporality AS temporality,
        resource_key,
        point_key,
        time,
        sum.value AS amount,
        start_time_unix_nano AS started
    FROM series_rows
    WHERE time IS NOT NULL AND isfinite(sum.value) AND sum.is_monotonic
        AND sum.aggregation_temporality IN ('DELTA', 'CUMULATIVE')
    QUALIFY row_number() OVER (
        PARTITION BY service_name, name, temporality, resource_key, point_key, time
        ORDER BY amount DESC, started DESC
    ) = 1
),
steps AS (
    SELECT
        *,
        lag(amount) OVER series AS earlier,
        temporality = 'CUMULATIVE' AND (amount < earlier OR started <> lag(started) OVER series)
            AS restarted
    FROM kept
    WINDOW series AS (
        PARTITION BY service_name, name, temporality, resource_key, point_key ORDER BY time
    )
)
SELECT
    service_name,
    name,
    date_trunc('hour', time) AS hour,
    sum(CASE
        WHEN temporality = 'DELTA' OR restarted THEN amount
        WHEN earlier IS NULL THEN 0
        ELSE amount - earlier
    END) AS increase,
    count(*) AS points,
    count(*) FILTER (restarted) AS resets
FROM steps
GROUP BY ALL
