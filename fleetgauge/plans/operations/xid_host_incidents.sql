-- uses: xid_events
WITH marked AS (
    SELECT
        *,
        time - lag(time) OVER (PARTITION BY host ORDER BY time) AS pause,
        coalesce(pause > INTERVAL 1 MINUTE, true) AS opens
    FROM xid_events
    WHERE host IS NOT NULL
)
SELECT
    host,
    min(time) AS start_time,
    max(time) AS end_time,
    count(*) AS events,
    count(DISTINCT gpu_uuid) AS gpus,
    count(DISTINCT xid) AS codes
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY time) AS incident FROM marked)
GROUP BY host, incident
HAVING gpus >= 2
