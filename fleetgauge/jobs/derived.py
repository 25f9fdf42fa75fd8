"""Small tables derived from the metrics table and updated incrementally as new feeds arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import (
    HOUR,
    MINUTE,
    time_bucket_index,
    time_bucket_start,
)
from fleetgauge.functions.payloads import is_finite
from fleetgauge.operators.ranking import latest_per
from fleetgauge.operators.screening import prefilter_by_keys
from fleetgauge.operators.selection import (
    select_gpu_metrics,
    filter_by_slots,
    collect_occupied_slots,
    drop_null_times,
)
from fleetgauge.operators.series import gauge_samples
from fleetgauge.session import materialize, small_tasks
from fleetgauge.sources.versioned_table import VersionedTable

_SERIES_KEYS = ["gpu_uuid", "name"]
_ROLLUP_KEY = ["hour", *_SERIES_KEYS]


def upsert_latest_readings(state_table: VersionedTable, feed: DataFrame) -> None:
    """Upsert `feed` into a table holding the latest value per GPU and metric.

    An older row never replaces a newer one, so feeds can arrive out of order or be replayed.
    """
    samples = _repartition_by_gpu_minute(_gpu_samples(feed))
    candidates_df = samples.select(*_SERIES_KEYS, "time", "value", "host", "record_id")
    if state_table.exists():
        candidates_df = candidates_df.unionByName(state_table.read())
    with small_tasks(feed.sparkSession):
        state_table.replace(
            latest_per(candidates_df, _SERIES_KEYS, ties=["record_id", "value", "host"])
        )


def build_hourly_rollup(rollup: VersionedTable, metrics: DataFrame) -> None:
    """Write the count, minimum, maximum, mean and last reading per hour, GPU and metric."""
    with small_tasks(metrics.sparkSession):
        rollup.replace(
            _aggregate_hourly(_readings(_gpu_samples(metrics))), _hour_index()
        )


def refresh_hourly_rollup(
    rollup: VersionedTable, metrics: DataFrame, late_metrics: DataFrame
) -> None:
    """Update `rollup`, which was built from `metrics`, with the late-arriving `late_metrics`.

    A late row may duplicate or supersede a reading, so aggregates cannot simply be incremented.
    Affected rollup rows are recomputed from the raw rows of their hours, and only those hours are
    read and rewritten.
    """
    late_samples = _gpu_samples(late_metrics)
    affected_keys = materialize(late_samples.select(*_ROLLUP_KEY).distinct())
    hours = collect_occupied_slots(affected_keys, HOUR, "hour")
    if not hours:
        return
    existing_samples = prefilter_by_keys(
        _gpu_samples(filter_by_slots(metrics, hours, HOUR)), _ROLLUP_KEY, affected_keys
    )
    recomputed_df = _aggregate_hourly(
        _readings(existing_samples.unionByName(late_samples))
    ).join(affected_keys, _ROLLUP_KEY, "semi")
    unchanged_df = rollup.read(hours).join(affected_keys, _ROLLUP_KEY, "anti")
    with small_tasks(metrics.sparkSession):
        rollup.replace_periods(
            unchanged_df.unionByName(recomputed_df), _hour_index(), hours
        )


def _gpu_samples(metrics: DataFrame) -> DataFrame:
    """Return the finite gauge samples that have a GPU UUID, with an added `hour` column."""
    valid_df = drop_null_times(select_gpu_metrics(metrics)).filter(
        is_finite("gauge.value")
    )
    samples = gauge_samples(valid_df, ["gpu_uuid", "host"])
    return samples.filter("gpu_uuid IS NOT NULL").withColumn(
        "hour", time_bucket_start("time", HOUR)
    )


def _repartition_by_gpu_minute(samples: DataFrame) -> DataFrame:
    """Add a `minute` column and repartition by GPU and minute.

    This keeps the metrics of a scrape colocated, so they compress well, while still spreading a
    high-volume GPU across many tasks.
    """
    bucketed_df = samples.withColumn("minute", time_bucket_index("time", MINUTE))
    return bucketed_df.repartition("gpu_uuid", "minute")


def _readings(samples: DataFrame) -> DataFrame:
    by_timestamp = _repartition_by_gpu_minute(samples).groupBy(
        *_ROLLUP_KEY, "minute", "time"
    )
    return by_timestamp.agg(F.max("value").alias("value"))


def _aggregate_hourly(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*_ROLLUP_KEY).agg(
        F.count("*").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.max_by("value", "time").alias("last_value"),
    )


def _hour_index() -> Column:
    return time_bucket_index("hour", HOUR)
