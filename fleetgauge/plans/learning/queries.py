"""Fitted baselines, usage profiles, forecasts and risk scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models import anomalies, baselines, forecast, risk, usage_profiles
from fleetgauge.plans.instants import TODAY, YESTERDAY
from fleetgauge.sources.dataset import Dataset


def power_model(
    spark: SparkSession, data_dir: str, split: datetime = YESTERDAY
) -> DataFrame:
    """Fit idle watts and watts per percent of load per GPU model, and evaluate on a later day."""
    return baselines.power_model(Dataset(spark, data_dir).read("gpu_snapshots"), split)


def cooling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GPUs that run hotter than predicted for their load."""
    return baselines.cooling_outliers(Dataset(spark, data_dir).read("gpu_snapshots"))


def gpu_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster GPUs into four usage profiles."""
    return usage_profiles.gpu_usage_clusters(
        Dataset(spark, data_dir).read("gpu_snapshots")
    )


def region_power_forecast(
    spark: SparkSession, data_dir: str, split: datetime = YESTERDAY
) -> DataFrame:
    """Return the day-ahead forecast and actual hourly power draw for each region."""
    return forecast.region_power_forecast(
        Dataset(spark, data_dir).read("gpu_snapshots"), split
    )


def overheat_risk(
    spark: SparkSession, data_dir: str, split: datetime = TODAY
) -> DataFrame:
    """Score each of today's readings for the risk that the GPU overheats within a minute."""
    return risk.overheat_risk(Dataset(spark, data_dir).metrics(), split)


def xid_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank GPUs by their risk of a new XID error."""
    return risk.xid_failure_risk(Dataset(spark, data_dir).metrics())


def telemetry_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect GPU-minutes with multivariate anomalies where no single gauge crosses a threshold."""
    return anomalies.telemetry_anomalies(Dataset(spark, data_dir).metrics())
