"""Queries on series, labels, counters and distributions across all services."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analytics import applications, catalog, sketches
from fleetgauge.plans.instants import NOW
from fleetgauge.sources.dataset import Dataset


def service_metric_catalog(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """List the metrics each service has sent since yesterday, with their series counts."""
    return catalog.service_metric_catalog(Dataset(spark, data_dir).metrics(), now)


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardinality and most frequent value of each label, per metric."""
    return catalog.label_cardinality(Dataset(spark, data_dir).metrics())


def unlabelled_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders whose GPU gauges are missing the GPU, host, cloud or region label."""
    return catalog.unlabelled_senders(Dataset(spark, data_dir).metrics())


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and GPU counts per service and hour."""
    return sketches.approx_active_series(Dataset(spark, data_dir).metrics())


def approx_noisy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter hosts that send more than 1% of all rows."""
    return sketches.approx_heavy_hitter_hosts(Dataset(spark, data_dir).metrics())


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly increase of each monotonic counter per service."""
    return applications.counter_increase(Dataset(spark, data_dir).metrics())


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p95 and p99 of the merged histograms per service and metric."""
    return applications.histogram_quantiles(Dataset(spark, data_dir).metrics())


def merge_exp_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge exponential histograms into one per service and metric."""
    return applications.merge_exp_histograms(Dataset(spark, data_dir).metrics())


def top_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five traces with the largest exemplar values per service and metric."""
    return applications.top_exemplars(Dataset(spark, data_dir).metrics())
