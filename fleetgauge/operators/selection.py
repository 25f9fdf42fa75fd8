"""Row filters for the metrics table. All use stored columns to allow predicate pushdown."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import to_micros, time_bucket_index, to_utc
from fleetgauge.functions.columns import is_in_numbers
from fleetgauge.vocabulary import GPU_METRIC_PREFIX, KEEP_PATTERN

_TRUSTED_DATE_METADATA_KEY = "matches_time"


def select_metrics(metrics: DataFrame, *names: str) -> DataFrame:
    """Keep rows with one of the given metric names."""
    return metrics.filter(F.col("name").isin(*names))


def select_gpu_metrics(metrics: DataFrame) -> DataFrame:
    """Keep rows for metrics reported by the GPU exporter."""
    return metrics.filter(F.col("name").startswith(GPU_METRIC_PREFIX))


def filter_by_name_pattern(df: DataFrame, pattern: str = KEEP_PATTERN) -> DataFrame:
    """Keep rows whose name fully matches `pattern`, and null names for validation to report."""
    return df.filter(
        F.col("name").isNull() | F.col("name").rlike(rf"\A(?:{pattern})\z")
    )


def filter_by_service(metrics: DataFrame, service: str) -> DataFrame:
    """Keep rows sent by `service`."""
    return metrics.filter(F.col("service_name") == service)


def drop_null_times(metrics: DataFrame) -> DataFrame:
    """Drop rows with a null `time`."""
    return metrics.filter("time IS NOT NULL")


def filter_by_date_range(
    metrics: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Keep rows whose `date` is between `start_date` and the optional `end_date`, inclusive."""
    date_col = F.col("date")
    return metrics.filter(
        date_col >= start_date
        if end_date is None
        else date_col.between(start_date, end_date)
    )


def mark_dates_trusted(metrics: DataFrame) -> DataFrame:
    """Record in the column metadata that `date` always matches `time`, as in validated rows.

    This enables partition pruning in `filter_recent`. Otherwise pruning could miss rows with an
    incorrect date, so data skipping relies only on the files' `time` statistics.
    """
    return metrics.withMetadata("date", {_TRUSTED_DATE_METADATA_KEY: True})


def filter_recent(
    metrics: DataFrame, lookback: timedelta, now: datetime | None = None
) -> DataFrame:
    """Keep rows at or after `now - lookback`, with no upper bound to allow for host clock skew."""
    start = to_utc(now) - lookback
    if metrics.schema["date"].metadata.get(_TRUSTED_DATE_METADATA_KEY):
        metrics = filter_by_date_range(metrics, start.date())
    return metrics.filter(F.col("time") >= start)


def filter_as_of(metrics: DataFrame, as_of: datetime) -> DataFrame:
    """Keep rows measured at or before `as_of`, for point-in-time replay of a query."""
    return metrics.filter(F.col("time") <= to_utc(as_of))


def collect_occupied_slots(
    df: DataFrame, bucket_size: timedelta, time_col: str = "time"
) -> set[int]:
    """Collect the indexes of non-empty time buckets.

    The size of the result is bounded by the time range rather than the row count.
    """
    buckets_df = (
        df.filter(f"{time_col} IS NOT NULL")
        .select(time_bucket_index(time_col, bucket_size))
        .distinct()
    )
    return {bucket for (bucket,) in buckets_df.collect()}


def filter_by_slots(
    metrics: DataFrame, buckets: Collection[int], bucket_size: timedelta
) -> DataFrame:
    """Keep rows in the given time buckets. An extra range predicate enables file skipping."""
    if not buckets:
        return metrics.limit(0)
    start_micros = min(buckets) * to_micros(bucket_size)
    end_micros = (max(buckets) + 1) * to_micros(bucket_size) - 1
    in_range_df = metrics.filter(
        f"time BETWEEN timestamp_micros({start_micros}) AND timestamp_micros({end_micros})"
    )
    bucketed_df = in_range_df.withColumn(
        "_slot", time_bucket_index("time", bucket_size)
    )
    return bucketed_df.filter(is_in_numbers("_slot", buckets)).drop("_slot")
