-- uses: unpivot_snapshots
SELECT
    time::DATE AS date,
    name,
    count(*) AS row_count,
    count(DISTINCT gpu_uuid) AS gpus,
    avg(value) AS value_avg
FROM unpivot_snapshots
GROUP BY ALL
