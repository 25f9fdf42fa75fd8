"""Test the models against brute-force references, synthetic cases and held-out data."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetgauge.models import anomalies, baselines, forecast, risk, usage_profiles
from fleetgauge.plans.instants import TODAY, YESTERDAY
from fleetgauge.plans.learning import queries
from fleetgauge.schema import GPU_SNAPSHOTS_SCHEMA
from fleetgauge.session import materialize
from fleetgauge.sources.dataset import Dataset
from tests.builders import at, make_df, make_gauge
from tests.comparing import assert_rows_equal, connect_duckdb, collect_rows


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def load_filtered_snapshots(data_dir: str, condition: str) -> pd.DataFrame:
    snapshots = connect_duckdb(data_dir).sql(
        "FROM gpu_snapshots WHERE gpu_uuid IS NOT NULL"
    )
    return snapshots.filter(condition).df()


@pytest.mark.parametrize("dataset", ["large_fleet", "awkward_fleet"])
def test_cooling_outliers_match_refitting_on_raw_rows(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = []
    for model, rows in load_filtered_snapshots(
        data_dir, "isfinite(util + temp_c)"
    ).groupby("model_name"):
        flagged: dict[str, int] = {}
        while True:
            inliers = rows[~rows.gpu_uuid.isin(flagged)]
            coeffs = np.polyfit(
                inliers.util, inliers.temp_c, int(inliers.util.nunique() > 1)
            )
            residuals = (rows.temp_c - np.polyval(coeffs, rows.util)).groupby(
                rows.gpu_uuid
            )
            mean_residuals, counts = (
                residuals.mean().to_dict(),
                residuals.size().to_dict(),
            )
            outliers = [
                gpu
                for gpu in mean_residuals
                if mean_residuals[gpu] > 3 and gpu not in flagged
            ]
            if not outliers:
                break
            flagged |= dict.fromkeys(outliers, max(flagged.values(), default=0) + 1)
        expected += [
            (model, gpu, iteration, counts[gpu], mean_residuals[gpu])
            for gpu, iteration in flagged.items()
        ]
    assert max(row[2] for row in expected) > 1
    assert_rows_equal(queries.cooling_outliers(spark, data_dir), expected)


def test_power_model_has_zero_error_on_linear_data(spark):
    rows = [
        {
            "snapshot_time": time,
            "model_name": "m",
            "util": util,
            "power_w": 80.1 + 6.3 * util,
        }
        for time in (at(-200_000), at(0))
        for util in (0.3, 41.7, 99.9)
    ]
    (fit,) = baselines.power_model(
        make_df(spark, rows, GPU_SNAPSHOTS_SCHEMA), YESTERDAY
    ).collect()
    assert fit[3:] == pytest.approx((80.1, 6.3, 0), abs=1e-5)


@pytest.mark.parametrize("dataset", ["small_fleet", "fleet", "large_fleet"])
def test_usage_clusters_are_compact_and_ordered_by_utilization(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    gpus = (
        queries.gpu_usage_clusters(spark, data_dir)
        .toPandas()
        .set_index("gpu_uuid")
        .sort_index()
    )
    rows = load_filtered_snapshots(
        data_dir, "isfinite(util + fb_used + fb_total) AND fb_total > 0"
    )
    util = (rows.util / 100).groupby(rows.gpu_uuid)
    memory_fraction = (rows.fb_used / rows.fb_total).groupby(rows.gpu_uuid)
    features = np.column_stack([util.mean(), util.std(ddof=0), memory_fraction.mean()])
    assert np.allclose(gpus[list(usage_profiles.FEATURES)], features)

    centers = gpus.groupby("cluster").mean()
    assert (
        list(centers.index) == [1, 2, 3, 4]
        and centers.util_mean.is_monotonic_increasing
    )
    distances = ((features[:, None] - centers.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == gpus.cluster).mean() >= 0.99
    assert (
        distances.min(axis=1).sum()
        <= 0.35 * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(
    "loads, clusters",
    [([5, 5], [1, 1]), ([90, 5, 5], [2, 1, 1]), ([0, 0.01, 0.02, 99], [1, 2, 3, 4])],
)
def test_few_distinct_usage_profiles_get_one_cluster_each(spark, loads, clusters):
    rows = [
        {"gpu_uuid": f"g{index}", "util": float(load), "fb_used": 1.0, "fb_total": 2.0}
        for index, load in enumerate(loads)
    ]
    result = usage_profiles.gpu_usage_clusters(
        make_df(spark, rows, GPU_SNAPSHOTS_SCHEMA)
    )
    assert [row.cluster for row in result.orderBy("gpu_uuid").collect()] == clusters


@pytest.mark.parametrize(
    "dataset, limit", [("small_fleet", 1.5), ("fleet", 1.5), ("large_fleet", 0.8)]
)
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, request, dataset, limit
):
    data_dir = request.getfixturevalue(dataset)
    hourly_power = connect_duckdb(data_dir).sql("""
        SELECT cloud_provider, cloud_region, hour, sum(watts) / 1000
        FROM (
            SELECT
                cloud_provider, cloud_region, hostname, gpu_index, gpu_uuid,
                date_trunc('hour', make_timestamp(epoch_us(snapshot_time))) AS hour,
                avg(power_w) AS watts
            FROM gpu_snapshots WHERE isfinite(power_w) GROUP BY ALL
        )
        GROUP BY ALL
    """)
    history, actual = {}, {}
    for cloud, region, hour, kw in hourly_power.fetchall():
        actual[cloud, region, hour] = kw
        if hour.date() < YESTERDAY.date():
            history.setdefault((cloud, region), []).append(kw)

    result = collect_rows(queries.region_power_forecast(spark, data_dir))
    assert len(result) == 24 * len(history) and all(row[4] >= 0 for row in result)
    assert [row[3] for row in result] == pytest.approx(
        [actual.get(row[:3]) for row in result]
    )
    eval_rows = [row for row in result if row[3] is not None]
    error = sum(abs(row[4] - row[3]) for row in eval_rows)
    assert error <= limit * sum(
        abs(np.mean(history[row[:2]]) - row[3]) for row in eval_rows
    )


def test_forecast_has_no_leakage_from_target_day(spark, awkward_fleet):
    snapshots = Dataset(spark, awkward_fleet).read("gpu_snapshots")
    history_df = snapshots.where(F.col("snapshot_time") < YESTERDAY)
    from_full, from_history = (
        forecast.region_power_forecast(df, YESTERDAY) for df in (snapshots, history_df)
    )
    assert_rows_equal(
        from_full.drop("actual_kw"), collect_rows(from_history.drop("actual_kw"))
    )


@pytest.mark.parametrize("dataset", ["large_fleet", "awkward_fleet"])
def test_overheat_risk_scores_all_examples_and_beats_temperature_baseline(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    expected = connect_duckdb(data_dir).sql("""
        SELECT gpu, make_timestamp(epoch_us(time)), heat, max(heat) OVER (
            PARTITION BY gpu ORDER BY epoch_us(time)
            RANGE BETWEEN 1 FOLLOWING AND 60000000 FOLLOWING
        ) > 85 AS overheats
        FROM (
            SELECT
                try_cast(gauge.attributes AS JSON) ->> 'uuid' AS gpu, time, max(gauge.value) AS heat
            FROM otel_metrics
            WHERE name = 'DCGM_FI_DEV_GPU_TEMP' AND isfinite(gauge.value)
                AND time >= '2024-01-31 00:00:00+00'
            GROUP BY ALL
        )
        QUALIFY gpu IS NOT NULL AND heat <= 85 AND overheats IS NOT NULL
    """)
    result = queries.overheat_risk(spark, data_dir)
    assert_rows_equal(result.drop("risk"), expected.fetchall())
    scored = result.toPandas()
    assert scored.risk.between(0, 1).all()
    if dataset == "large_fleet":
        baseline_auc = compute_roc_auc(scored.temp_c, scored.overheats)
        assert compute_roc_auc(scored.risk, scored.overheats) >= max(0.98, baseline_auc)


def test_overheat_risk_has_no_leakage_from_future_readings(spark, fleet):
    metrics = Dataset(spark, fleet).metrics()
    is_past = F.col("time") <= at(-300)
    perturbed_gauge = F.when(is_past, F.col("gauge")).otherwise(
        F.col("gauge").withField("value", F.lit(99.0))
    )
    original, perturbed = (
        {
            row[:2]: row.risk
            for row in risk.overheat_risk(df, TODAY).where(is_past).collect()
        }
        for df in (metrics, metrics.withColumn("gauge", perturbed_gauge))
    )
    assert original and original == pytest.approx(
        {key: perturbed[key] for key in original}
    )


def test_overheat_risk_handles_no_positive_training_examples(spark):
    rows = [make_gauge("temp_c", second, 50) for second in (-2000, -1990)]
    rows += [
        make_gauge("temp_c", 10 * step, temp_c)
        for step, temp_c in enumerate([60, 84, 90])
    ]
    cool, warm = (
        risk.overheat_risk(make_df(spark, rows), TODAY).orderBy("time").collect()
    )
    assert 0 <= cool.risk < warm.risk <= 1


def test_fault_risk_beats_prior_error_baseline_on_held_out_data(spark, large_fleet):
    examples = materialize(
        risk.build_fault_examples(Dataset(spark, large_fleet).metrics())
    )
    labeled = examples.where("faults_next IS NOT NULL")
    is_held_out = F.col("last_seen") >= TODAY
    score = risk.fit_risk_model(
        labeled.where(~is_held_out), risk.FAULT_FEATURES, "faults_next"
    )
    held_out = labeled.where(is_held_out).withColumn("risk", score).toPandas()
    model_auc, baseline_auc = (
        compute_roc_auc(scores, held_out.faults_next)
        for scores in (held_out.risk, held_out.earlier_events)
    )
    assert model_auc > max(0.6, baseline_auc)


def test_example_before_long_gap_is_unlabeled(spark):
    codes = {-9030: 0, -630: 13, -330: 13, -30: 79}
    examples = risk.build_fault_examples(
        make_df(spark, [make_gauge("xid", *reading) for reading in codes.items()])
    )
    expected = [(at(-9030), None), (at(-630), False), (at(-330), True), (at(-30), None)]
    assert_rows_equal(examples.select("last_seen", "faults_next"), expected)


def test_fault_risk_ranks_gpus_similar_to_faulty_ones_highest(spark):
    rng, rows = random.Random(2), []
    for gpu in range(30):
        temp_c, code = (92 if gpu < 5 else 55), 0
        for step in range(-40, 0):
            code += rng.random() < (0.4 if 0 < gpu < 5 else 0.01)
            rows.append(make_gauge("xid", 300 * step, code, f"g{gpu}"))
            rows.append(make_gauge("temp_c", 300 * step, temp_c, f"g{gpu}"))
    ranking = [
        row.gpu_uuid for row in risk.xid_failure_risk(make_df(spark, rows)).collect()
    ]
    assert len(ranking) == 30 and set(ranking[:5]) == {f"g{gpu}" for gpu in range(5)}


def test_detects_multivariate_anomalies_missed_by_thresholds(spark):
    rng, rows = random.Random(4), []
    for gpu in range(20):
        for minute in range(-60, 0):
            is_injected = minute == -7 and gpu < 4
            util = 2.0 if is_injected else rng.uniform(0, 100)
            readings = {
                "util_pct": util,
                "engine_active": util / 100,
                "temp_c": (
                    99
                    if is_injected and gpu == 2
                    else 40 + 0.4 * util + rng.gauss(0, 1)
                ),
                "power_w": (1 + gpu % 2)
                * (500 if is_injected else 80 + 5 * util + rng.gauss(0, 8)),
                "mem_clock_mhz": 2619,
                # Only a new XID code suppresses an anomaly. A counter reset is not an anomaly.
                "xid": 79 if gpu == 0 or (gpu == 3 and minute >= -7) else 0,
                "nvlink_mb": 600
                * (minute + 30 if gpu == 5 and minute >= -30 else minute + 10**6),
            }
            model = "large" if gpu % 2 else None
            for column, value in readings.items():
                rows.append(
                    make_gauge(column, 60 * minute, value, f"g{gpu}", model_name=model)
                )
    result = anomalies.telemetry_anomalies(make_df(spark, rows))
    assert_rows_equal(
        result.select("gpu_uuid", "minute", "main_gauge"),
        [("g0", at(-450), "power_w"), ("g1", at(-450), "power_w")],
    )


def test_anomaly_recall_and_precision_on_burn_in_hosts(spark, large_fleet):
    metrics = spark.read.parquet(f"{large_fleet}/burn_in_metrics.parquet")
    median_busy_power = (
        "median(if(util_pct > 75, power_w, NULL)) OVER (PARTITION BY model_name)"
    )
    is_fault = f"""(
        util_pct - 100 * engine_active > 25 OR mem_util_pct - util_pct > 25
        OR util_pct < 10 AND temp_c > 65
        OR util_pct > 75 AND (temp_c < 80 AND sm_clock_mhz < 1500 OR power_w < 0.7 * {median_busy_power})
    ) AS is_fault"""
    labeled = anomalies.aggregate_gpu_minutes(metrics).selectExpr("*", is_fault)
    faults, detected = (
        set(collect_rows(df.select("gpu_uuid", "minute")))
        for df in (labeled.where("is_fault"), anomalies.telemetry_anomalies(metrics))
    )
    assert len(detected & faults) > max(0.6 * len(faults), 0.9 * len(detected))
