-- uses: latest_in_windows
SELECT *, round((100 * used_mib / (used_mib + free_mib))::DECIMAL(30, 12), 1)::DOUBLE AS pct_used
FROM (
    SELECT
        window_start,
        host,
        gpu_uuid,
        max(value) FILTER (name = 'DCGM_FI_DEV_FB_USED') AS used_mib,
        max(value) FILTER (name = 'DCGM_FI_DEV_FB_FREE') AS free_mib
    FROM latest_in_windows
    GROUP BY ALL
)
WHERE used_mib / nullif(used_mib + free_mib, 0) > 0.8
