"""The nine standard fleet queries and the report that publishes them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analytics import arrivals, faults, memory, power, thermal, utilization
from fleetgauge.jobs.report import publish_fleet_report
from fleetgauge.plans.instants import NOW
from fleetgauge.session import scratch_folder
from fleetgauge.sources.dataset import Dataset


def ingest_rate(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Count rows and distinct metrics per minute over the last 15 minutes."""
    return arrivals.ingest_rate(Dataset(spark, data_dir).metrics(), now)


def utilization_percentiles(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute median, p95 and p99 utilization per cloud and region over the last hour."""
    return utilization.utilization_percentiles(Dataset(spark, data_dir).metrics(), now)


def hottest_gpus(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the ten GPUs with the highest current temperature."""
    return thermal.hottest_gpus(Dataset(spark, data_dir).metrics(), now)


def xid_errors(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return the highest XID error code and affected GPUs per cloud and region for the last day."""
    return faults.xid_errors(Dataset(spark, data_dir).metrics(), now)


def power_draw(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Sum power samples per cloud and minute over the last six hours."""
    return power.power_draw(Dataset(spark, data_dir).metrics(), now)


def memory_pressure(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return GPUs that currently use more than 80% of their memory."""
    return memory.memory_pressure(Dataset(spark, data_dir).metrics(), now)


def underutilized_gpus(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return GPUs whose p95 utilization was below 10% over the last hour."""
    return utilization.underutilized_gpus(Dataset(spark, data_dir).metrics(), now)


def thermal_throttling(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the last hour's GPU-minutes that ran hot and stayed below the rated clock speed."""
    return thermal.thermal_throttling(Dataset(spark, data_dir).metrics(), now)


def recent_samples(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return today's 20 most recent rows with their labels."""
    return arrivals.recent_samples(Dataset(spark, data_dir).metrics(), now)


def fleet_report(
    spark: SparkSession, data_dir: str, now: datetime = NOW, output: str | None = None
) -> DataFrame:
    """Publish the nine fleet queries as of `now` and return the row count of each result."""
    metrics = Dataset(spark, data_dir).checked_metrics()
    return publish_fleet_report(metrics, output or scratch_folder(spark, "report"), now)
