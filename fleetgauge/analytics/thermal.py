"""GPU temperature and thermal throttling analytics."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    time_bucket_index,
)
from fleetgauge.operators.measures import max_measure, min_measure, row_count, total
from fleetgauge.operators.ranking import latest_per, top_k
from fleetgauge.operators.selection import filter_recent
from fleetgauge.operators.sequences import aggregate_runs
from fleetgauge.operators.series import (
    aggregate_by_labels,
    gauge_samples,
    gpu_readings,
    pivot_metrics,
    select_gauges,
    aggregate_by_time_bucket,
)
from fleetgauge.vocabulary import HOT_THRESHOLD_C, RATED_CLOCK_MHZ

THROTTLE_GAUGES = ("temp_c", "sm_clock_mhz")
THROTTLE_LABELS = ("cloud", "host", "gpu_uuid")

_TIME_CONSTANTS_PER_SLICE = 5
# After this many slices the decay is exp(-1500), so even the largest double underflows to zero.
_SLICES_TO_UNDERFLOW = 300


def is_throttled(
    hot_c: float = HOT_THRESHOLD_C, rated_mhz: float = RATED_CLOCK_MHZ
) -> Column:
    """Return whether `temp_c` is above `hot_c` and `sm_clock_mhz` is below `rated_mhz`."""
    return (F.col("temp_c") > hot_c) & (F.col("sm_clock_mhz") < rated_mhz)


def hottest_first_order() -> list[Column]:
    """Return sort keys for descending temperature, breaking ties by GPU UUID."""
    return [F.desc_nulls_last("temp_c"), F.asc_nulls_last("gpu_uuid")]


def hottest_gpus(
    metrics: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = 5 * MINUTE,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` GPUs by latest temperature, ignoring earlier readings."""
    location_cols = ["host", "cloud", "region", "gpu_idx"]
    rows = select_gauges(filter_recent(metrics, lookback, now), "temp_c")
    samples = gauge_samples(rows, [*location_cols, "gpu_uuid"]).withColumnRenamed(
        "value", "temp_c"
    )
    latest = latest_per(
        samples, ["gpu_uuid"], ties=["record_id", "temp_c", *location_cols]
    )
    return top_k(latest, hottest_first_order(), k).select(
        *location_cols, "gpu_uuid", "temp_c", "time"
    )


def thermal_throttling(
    metrics: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = HOUR,
    hot_c: float = HOT_THRESHOLD_C,
    rated_mhz: float = RATED_CLOCK_MHZ,
) -> DataFrame:
    """Find minutes in which a GPU exceeded `hot_c` and never reached the rated clock speed.

    Results are sorted by minute and temperature, both descending. A single full-speed sample
    excludes its minute; use `find_throttled_samples` to detect shorter throttling.
    """
    rows = select_gauges(filter_recent(metrics, lookback, now), *THROTTLE_GAUGES)
    per_minute = aggregate_by_time_bucket(
        rows, THROTTLE_LABELS, pivot_metrics(*THROTTLE_GAUGES)
    )
    return per_minute.filter(is_throttled(hot_c, rated_mhz)).orderBy(
        F.desc("minute"), F.desc("temp_c")
    )


def find_throttled_samples(
    metrics: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = HOUR,
    hot_c: float = HOT_THRESHOLD_C,
    rated_mhz: float = RATED_CLOCK_MHZ,
) -> DataFrame:
    """Find individual scrapes in which a GPU was both above `hot_c` and below `rated_mhz`."""
    rows = select_gauges(filter_recent(metrics, lookback, now), *THROTTLE_GAUGES)
    measures = pivot_metrics(*THROTTLE_GAUGES)
    # Filter early: a temperature at or below the threshold cannot be the maximum of a hot scrape.
    candidates = rows.filter(
        (measures["temp_c"].source > hot_c)
        | measures["sm_clock_mhz"].source.isNotNull()
    )
    scrapes = aggregate_by_labels(
        candidates, THROTTLE_LABELS, ["time"], measures, labels_repeat=False
    )
    return scrapes.filter(is_throttled(hot_c, rated_mhz))


def throttle_episodes(
    metrics: DataFrame,
    max_gap: timedelta = 30 * SECOND,
    hot_c: float = HOT_THRESHOLD_C,
    rated_mhz: float = RATED_CLOCK_MHZ,
) -> DataFrame:
    """Find runs of consecutive throttled scrapes per GPU and their percentage clock speed loss."""
    scrapes = gpu_readings(metrics, *THROTTLE_GAUGES).dropna(subset=THROTTLE_GAUGES)
    measures = {
        "scrapes": row_count(),
        "peak_temp_c": max_measure("temp_c"),
        "min_clock_mhz": min_measure("sm_clock_mhz"),
        "clock_sum": total("sm_clock_mhz"),
    }
    flagged = scrapes.withColumn("throttled", is_throttled(hot_c, rated_mhz))
    episodes = aggregate_runs(
        flagged, ["gpu_uuid"], ["throttled"], measures, max_gap
    ).filter("throttled")
    clock_loss_pct = 100 * (1 - F.expr("clock_sum / scrapes") / rated_mhz)
    return episodes.select(
        "gpu_uuid",
        "start_time",
        "end_time",
        "scrapes",
        "peak_temp_c",
        "min_clock_mhz",
        clock_loss_pct.alias("clock_loss_pct"),
    )


def smoothed_temperature(
    metrics: DataFrame, time_constant: timedelta = MINUTE
) -> DataFrame:
    """Compute the time-weighted exponential moving average (EMA) at each temperature reading.

    The recurrence is s = w * previous + (1 - w) * value, with w = exp(-elapsed / time_constant).
    It is linear, so each short time slice of a GPU's history reduces to a decay factor and an
    offset. Composing these in order per GPU gives the exact initial value for each slice.
    """

    def scaled_elapsed(start: Column | str, end: str) -> Column:
        return micros_between(start, end) / to_micros(time_constant)

    slice_index = time_bucket_index("time", _TIME_CONSTANTS_PER_SLICE * time_constant)
    slice_window = Window.partitionBy("gpu_uuid", "slice").orderBy("time")
    readings = gpu_readings(metrics, "temp_c").withColumn("slice", slice_index)
    weighted = readings.withColumns(
        {
            "share": -F.expm1(
                -scaled_elapsed(F.lag("time").over(slice_window), "time")
            ),
            "age": scaled_elapsed(F.min("time").over(slice_window), "time"),
        }
    )
    # EMA contribution of the readings after the first in each slice. The scale factor is at most
    # 1, which prevents overflow.
    scale = F.exp(F.col("age") - _TIME_CONSTANTS_PER_SLICE)
    contribution = F.sum(F.expr("share * temp_c") * scale).over(slice_window) / scale
    partial_ema = weighted.withColumn("added", F.coalesce(contribution, F.lit(0.0)))

    slices = partial_ema.groupBy("gpu_uuid", "slice").agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.min_by("temp_c", "time").alias("first_c"),
        F.max_by("added", "time").alias("added"),
        F.min("temp_c").alias("low_c"),
        F.max("temp_c").alias("high_c"),
    )
    gpu_window = Window.partitionBy("gpu_uuid").orderBy("slice")
    preceding_window = gpu_window.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.coalesce(
        scaled_elapsed(F.lag("last_time").over(gpu_window), "first_time"),
        F.lit(math.inf),
    )
    duration = scaled_elapsed("first_time", "last_time")
    first_term = F.expr("-expm1(-gap) * first_c")
    step = F.struct(
        F.exp(-F.col("gap") - duration).alias("decay"),
        (first_term * F.exp(-duration) + F.col("added")).alias("offset"),
    )
    steps = F.collect_list(step).over(
        gpu_window.rangeBetween(-_SLICES_TO_UNDERFLOW, -1)
    )
    previous_ema = F.aggregate(
        "steps", F.lit(0.0), lambda acc, x: acc * x["decay"] + x["offset"]
    )
    slices_with_steps = slices.withColumn("gap", gap).withColumn("steps", steps)
    seeds = slices_with_steps.select(
        "gpu_uuid",
        "slice",
        (previous_ema * F.exp(-F.col("gap")) + first_term).alias("seed_c"),
        F.min("low_c").over(preceding_window).alias("low_c"),
        F.max("high_c").over(preceding_window).alias("high_c"),
    )

    # Clamp the average so floating-point error cannot push it outside the range of its inputs.
    running_min = F.least("low_c", F.min("temp_c").over(slice_window))
    running_max = F.greatest("high_c", F.max("temp_c").over(slice_window))
    clamped_ema = F.least(
        F.greatest(F.expr("seed_c * exp(-age) + added"), running_min), running_max
    )
    seeded = partial_ema.join(seeds, ["gpu_uuid", "slice"])
    return seeded.select("gpu_uuid", "time", "temp_c", clamped_ema.alias("smoothed_c"))
