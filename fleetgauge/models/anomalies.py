"""Multivariate anomaly detection for GPU-minutes in which no single gauge crosses a threshold.

High power at zero load, or high temperature at low power, is anomalous even if each value is in
its normal range. Gauges are standardised per GPU model, their covariance is estimated across the
fleet, and each minute is scored by its Mahalanobis distance from the fitted distribution.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.analytics.faults import extract_xid_events
from fleetgauge.functions.clock import MINUTE, seconds_between, time_bucket_start
from fleetgauge.functions.payloads import is_finite
from fleetgauge.operators.joins import lookup_join
from fleetgauge.operators.measures import max_measure, total
from fleetgauge.operators.sequences import consecutive_intervals
from fleetgauge.operators.series import (
    gauge_value,
    gpu_readings,
    select_gauges,
    aggregate_by_time_bucket,
)
from fleetgauge.session import materialize
from fleetgauge.vocabulary import GAUGES, HOT_THRESHOLD_C

# Some gauges are perfectly collinear. This fraction of each gauge's variance is added to the
# covariance diagonal, so that a tiny deviation from collinearity does not get an unbounded score.
_NOISE_FLOOR = 0.01
_CONVERGENCE_RATIO = 1.05
# The XID gauge is a categorical error code, so it is handled as events rather than as a feature.
_FEATURE_GAUGES = [gauge for gauge in GAUGES if gauge != "xid"]


@dataclass(frozen=True)
class _GaussianModel:
    """The mean vector and precision (inverse covariance) matrix of the standardised gauges."""

    mean: np.ndarray
    precision: np.ndarray

    def contributions(self) -> Column:
        """Return each gauge's contribution to the squared distance of the array column `z`."""
        deviations_sql = (
            f"zip_with(z, {_array_sql(self.mean)}, (value, mean) -> value - mean)"
        )
        precision_rows_sql = ", ".join(map(_array_sql, self.precision))
        dot_product_sql = f"aggregate(zip_with(weights, {deviations_sql}, (w, d) -> w * d), 0D, (a, b) -> a + b)"
        return F.expr(
            f"zip_with(array({precision_rows_sql}), {deviations_sql}, (weights, offset) -> offset * {dot_product_sql})"
        )


def telemetry_anomalies(metrics: DataFrame, min_score: float = 6.0) -> DataFrame:
    """Return GPU-minutes scoring at least `min_score` that are neither hot nor have a new error.

    `main_gauge` contributes most to the `score`, and `main_value` is its value in that minute.
    Outliers inflate the covariance, so the model is refitted without them until their count
    converges.
    """
    gpu_minutes = materialize(
        _with_z_scores(materialize(aggregate_gpu_minutes(metrics)))
    )
    scored_df = _with_anomaly_scores(gpu_minutes, _fit_gaussian(gpu_minutes))
    previous_count = 0
    while (
        outlier_count := scored_df.filter(F.col("score") >= min_score).count()
    ) > _CONVERGENCE_RATIO * previous_count:
        scored_df = _with_anomaly_scores(
            gpu_minutes, _fit_gaussian(scored_df.filter(F.col("score") < min_score))
        )
        previous_count = outlier_count
    main_gauge_index = F.expr("int(array_position(parts, array_max(parts))) - 1")
    return scored_df.filter((F.col("score") >= min_score) & ~F.col("alarming")).select(
        "gpu_uuid",
        "model_name",
        "minute",
        "score",
        F.get(F.lit(_FEATURE_GAUGES), main_gauge_index).alias("main_gauge"),
        F.get(F.array(*_FEATURE_GAUGES), main_gauge_index).alias("main_value"),
    )


def aggregate_gpu_minutes(metrics: DataFrame) -> DataFrame:
    """Return each gauge's mean per GPU and minute, with a rule-based `alarming` flag.

    A minute is flagged if it exceeds the temperature threshold or has a new XID error. A latched
    code from an earlier error does not count. The NVLink counter is converted to a per-second rate,
    skipping counter resets.
    """
    level_gauges = [gauge for gauge in _FEATURE_GAUGES if gauge != "nvlink_mb"]
    measures = {"peak_c": max_measure(gauge_value("temp_c"))}
    for gauge in level_gauges:
        measures[f"{gauge}_sum"] = total(gauge_value(gauge))
        measures[f"{gauge}_n"] = total(F.when(gauge_value(gauge).isNotNull(), 1))
    readings = select_gauges(metrics, *level_gauges).filter(is_finite("gauge.value"))
    aggregated_df = aggregate_by_time_bucket(
        readings, ["gpu_uuid", "model_name"], measures
    ).filter("gpu_uuid IS NOT NULL")

    group_keys = ["gpu_uuid", time_bucket_start("time", MINUTE).alias("minute")]
    intervals = consecutive_intervals(
        gpu_readings(metrics, "nvlink_mb"), ["gpu_uuid"], ["nvlink_mb"], MINUTE
    )
    elapsed_seconds = F.sum(seconds_between("previous.time", "time"))
    rate = (F.expr("sum(nvlink_mb - previous.nvlink_mb)") / elapsed_seconds).alias(
        "nvlink_mb"
    )
    nvlink_rates = (
        intervals.filter("nvlink_mb >= previous.nvlink_mb")
        .groupBy(group_keys)
        .agg(rate)
    )
    xid_events = extract_xid_events(gpu_readings(metrics, "xid"))
    error_counts = xid_events.groupBy(group_keys).agg(F.count("*").alias("errors"))
    for stats_df in (nvlink_rates, error_counts):
        aggregated_df = aggregated_df.join(stats_df, ["gpu_uuid", "minute"], "left")
    return aggregated_df.selectExpr(
        "gpu_uuid",
        "model_name",
        "minute",
        f"(peak_c > {HOT_THRESHOLD_C} OR errors > 0) IS TRUE AS alarming",
        *(f"{gauge}_sum / {gauge}_n AS {gauge}" for gauge in level_gauges),
        "nvlink_mb",
    )


def _with_z_scores(gpu_minutes: DataFrame) -> DataFrame:
    """Add `z`, an array of gauge z-scores per GPU model. Missing gauges are mean-imputed."""
    keyed_df = gpu_minutes.withColumn("model", F.struct("model_name"))
    model_stats = keyed_df.groupBy("model").agg(
        F.array(*map(F.avg, _FEATURE_GAUGES)).alias("means"),
        F.array(*map(F.stddev_pop, _FEATURE_GAUGES)).alias("sds"),
    )
    z_score_exprs = (
        f"coalesce(if(sds[{i}] > 1e-9 * abs(means[{i}]), ({gauge} - means[{i}]) / sds[{i}], 0), 0)"
        for i, gauge in enumerate(_FEATURE_GAUGES)
    )
    z_array_sql = f"array({', '.join(z_score_exprs)}) AS z"
    return lookup_join(keyed_df, model_stats, ["model"]).selectExpr(
        *gpu_minutes.columns, z_array_sql
    )


def _fit_gaussian(gpu_minutes: DataFrame) -> _GaussianModel:
    """Aggregate the moments in Spark and invert only the 10x10 covariance matrix on the driver."""
    n_features = len(_FEATURE_GAUGES)
    index_pairs = list(combinations_with_replacement(range(n_features), 2))
    first_moments_sql = ", ".join(
        f"coalesce(avg(z[{i}]), 0)" for i in range(n_features)
    )
    second_moments_sql = ", ".join(
        f"coalesce(avg(z[{i}] * z[{j}]), 0)" for i, j in index_pairs
    )
    moments = gpu_minutes.selectExpr(
        f"array({first_moments_sql})", f"array({second_moments_sql})"
    ).first()
    mean, second_moments = map(np.array, moments)
    covariance = np.zeros((n_features, n_features))
    for (i, j), second_moment in zip(index_pairs, second_moments):
        covariance[i, j] = covariance[j, i] = second_moment - mean[i] * mean[j]
    return _GaussianModel(
        mean, np.linalg.inv(covariance + _NOISE_FLOOR * np.eye(n_features))
    )


def _with_anomaly_scores(gpu_minutes: DataFrame, model: _GaussianModel) -> DataFrame:
    distance = F.expr("sqrt(greatest(aggregate(parts, 0D, (a, b) -> a + b), 0))")
    return gpu_minutes.withColumn("parts", model.contributions()).withColumn(
        "score", distance
    )


def _array_sql(numbers: np.ndarray) -> str:
    return f"array({', '.join(f'{float(number)!r}D' for number in numbers)})"
