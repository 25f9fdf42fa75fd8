-- uses: ingest_rate, utilization_percentiles, hottest_gpus, xid_errors, power_draw
-- uses: memory_pressure, underutilized_gpus, thermal_throttling, recent_samples
SELECT query_no, query_name, TIMESTAMP '2024-01-31 00:10:30' AS as_of, row_count
FROM (
    SELECT 0, 'ingest_rate', count(*) FROM ingest_rate
    UNION ALL SELECT 1, 'utilization_percentiles', count(*) FROM utilization_percentiles
    UNION ALL SELECT 2, 'hottest_gpus', count(*) FROM hottest_gpus
    UNION ALL SELECT 3, 'xid_errors', count(*) FROM xid_errors
    UNION ALL SELECT 4, 'power_draw', count(*) FROM power_draw
    UNION ALL SELECT 5, 'memory_pressure', count(*) FROM memory_pressure
    UNION ALL SELECT 6, 'underutilized_gpus', count(*) FROM underutilized_gpus
    UNION ALL SELECT 7, 'thermal_throttling', count(*) FROM thermal_throttling
    UNION ALL SELECT 8, 'recent_samples', count(*) FROM recent_samples
) sizes (query_no, query_name, row_count)
