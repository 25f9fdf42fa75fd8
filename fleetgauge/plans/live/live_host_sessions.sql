-- uses: landed
WITH instants AS (
    SELECT
        host,
        time,
        count(*) AS n,
        time - lag(time) OVER (PARTITION BY host ORDER BY time) <= INTERVAL 1 MINUTE AS continues
    FROM landed
    WHERE host IS NOT NULL AND time IS NOT NULL
    GROUP BY host, time
)
SELECT host, min(time) AS start_time, max(time) AS end_time, sum(n)::BIGINT AS row_count
FROM (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY host ORDER BY time) AS session
    FROM instants
)
GROUP BY host, session
