WITH taken AS (
    SELECT model_name, util, power_w, snapshot_time < TIMESTAMPTZ '2024-01-30 00:00:00+00' AS trains
    FROM gpu_snapshots
    WHERE model_name IS NOT NULL AND isfinite(util) AND isfinite(power_w)
),
fits AS (
    SELECT
        model_name,
        regr_intercept(power_w, util) AS idle_watts,
        regr_slope(power_w, util) AS watts_per_pct
    FROM taken
    WHERE trains
    GROUP BY ALL
    HAVING count(DISTINCT util) >= 2
)
SELECT
    model_name,
    count(*) FILTER (trains) AS train_rows,
    count(*) FILTER (NOT trains) AS test_rows,
    idle_watts,
    watts_per_pct,
    sqrt(avg(pow(power_w - idle_watts - watts_per_pct * util, 2)) FILTER (NOT trains))
        AS test_rmse_w
FROM taken
LEFT JOIN fits USING (model_name)
GROUP BY ALL
