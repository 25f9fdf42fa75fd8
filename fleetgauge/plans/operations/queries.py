"""Operational queries on power, faults, temperature, utilization and data delivery."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analytics import (
    arrivals,
    devices,
    faults,
    power,
    sketches,
    thermal,
    utilization,
)
from fleetgauge.plans.instants import NOW
from fleetgauge.session import scratch_folder
from fleetgauge.sources.dataset import Dataset
from fleetgauge.sources.versioned_table import VersionedTable


def mean_power_draw(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Compute mean power draw in kilowatts per cloud and minute over the last six hours."""
    return power.mean_power_draw(Dataset(spark, data_dir).metrics(), now)


def host_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and idle-GPU energy consumption per host and day."""
    return power.host_energy(Dataset(spark, data_dir).metrics())


def xid_event_rate(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the count and hourly rate of new XID errors per cloud and region for the last day."""
    return faults.xid_event_rate(Dataset(spark, data_dir).metrics(), now)


def xid_event_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each XID error with its GPU's telemetry from the preceding five minutes."""
    return faults.xid_event_context(Dataset(spark, data_dir).metrics())


def xid_host_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of XID errors that affect multiple GPUs on the same host."""
    return faults.xid_host_incidents(Dataset(spark, data_dir).metrics())


def throttled_samples(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the last hour's scrapes in which a GPU was both hot and at a reduced clock speed."""
    return thermal.find_throttled_samples(Dataset(spark, data_dir).metrics(), now)


def throttle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous periods of thermal throttling per GPU."""
    return thermal.throttle_episodes(Dataset(spark, data_dir).metrics())


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a moving average to each temperature reading to separate sustained heat from spikes."""
    return thermal.smoothed_temperature(Dataset(spark, data_dir).metrics())


def approx_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly temperature sketches and merge them into daily percentiles per GPU model."""
    summaries = VersionedTable(spark, scratch_folder(spark, "temperature-summaries"))
    summaries.replace(
        sketches.hourly_temperature_summaries(Dataset(spark, data_dir).metrics())
    )
    return sketches.daily_temperature(summaries.read())


def idle_hosts(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return hosts on which every GPU was underutilized over the last hour."""
    return utilization.idle_hosts(Dataset(spark, data_dir).metrics(), now)


def fleet_utilization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilization of the fleet and of each cloud, region and host."""
    return utilization.fleet_utilization_rollup(Dataset(spark, data_dir).metrics())


def resample_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each GPU's utilization to a common one-minute grid."""
    return utilization.resample_utilization(Dataset(spark, data_dir).metrics())


def approx_utilization_percentiles(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Estimate utilization percentiles per cloud and region over the last hour."""
    return sketches.approx_utilization_percentiles(
        Dataset(spark, data_dir).metrics(), now
    )


def pivot_gpu_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per GPU and minute, with a column for each gauge."""
    return devices.pivot_gpu_minutes(Dataset(spark, data_dir).metrics())


def gpu_scorecard(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return one health summary row per GPU for the last hour."""
    return devices.gpu_scorecard(Dataset(spark, data_dir).metrics(), now)


def nvlink_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NVLink traffic and throughput per GPU and hour."""
    return devices.nvlink_throughput(Dataset(spark, data_dir).metrics())


def gpu_placement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GPU's placements with their start and end times."""
    return devices.gpu_placement_history(Dataset(spark, data_dir).metrics())


def reporting_gaps(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Find periods in which a GPU reported no data, including ongoing gaps."""
    return arrivals.reporting_gaps(Dataset(spark, data_dir).metrics(), now)


def target_health(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Classify scrape targets as up, down, never scraped or unlisted."""
    dataset = Dataset(spark, data_dir)
    return arrivals.target_health(
        dataset.read("scrapes"), dataset.read("scrape_targets"), now
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute datapoint delivery lag and resend frequency per collector."""
    dataset = Dataset(spark, data_dir)
    return arrivals.delivery_lag(
        dataset.read("otlp_requests"), dataset.read("collectors")
    )


def fast_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders whose clock skew gives their datapoints future timestamps."""
    return arrivals.fast_clocks(Dataset(spark, data_dir).read("otlp_requests"))
