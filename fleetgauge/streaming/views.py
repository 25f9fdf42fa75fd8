"""Fleet queries as windowed views. Each shares its final steps with the equivalent batch query."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.analytics import arrivals, faults, memory, thermal, utilization
from fleetgauge.analytics.utilization import (
    GPU_LOCATION_KEYS,
    REGION_KEYS,
    UTIL_PERCENTILES,
)
from fleetgauge.functions.clock import DAY, HOUR, MINUTE
from fleetgauge.operators.measures import (
    Measures,
    max_measure,
    min_measure,
    merge_aggregates,
    row_count,
    total,
)
from fleetgauge.operators.percentiles import exact_percentiles
from fleetgauge.operators.ranking import top_per_group
from fleetgauge.operators.series import gauge_samples, pivot_metrics, select_gauges
from fleetgauge.streaming.windows import WindowedView
from fleetgauge.vocabulary import (
    HOT_THRESHOLD_C,
    IDLE_THRESHOLD_PCT,
    MEMORY_PRESSURE_RATIO,
    RATED_CLOCK_MHZ,
)


def ingest_rate() -> WindowedView:
    """Count rows and distinct metric names per minute."""
    return WindowedView(
        samples=lambda metrics: metrics.select("time", "name"),
        keys=["name"],
        measures=lambda: {"rows": row_count()},
        finish=lambda df: arrivals.aggregate_ingest_rate(
            _rename_window_to_minute(df), "minute"
        ),
        time_column="minute",
    )


def power_draw() -> WindowedView:
    """Sum all power samples per cloud and minute, in kilowatts."""
    return WindowedView(
        samples=lambda metrics: gauge_samples(
            select_gauges(metrics, "power_w"), ["cloud"]
        ),
        keys=["cloud"],
        measures=lambda: {"watts": total("value"), "samples": row_count()},
        finish=lambda df: _rename_window_to_minute(df).selectExpr(
            "cloud", "minute", "watts / 1000 AS kilowatts", "samples"
        ),
        time_column="minute",
    )


def thermal_throttling(
    hot_c: float = HOT_THRESHOLD_C, rated_mhz: float = RATED_CLOCK_MHZ
) -> WindowedView:
    """Find the minutes in which a GPU ran hot and stayed below its rated clock speed."""
    gauges = thermal.THROTTLE_GAUGES
    labels = thermal.THROTTLE_LABELS
    return WindowedView(
        samples=lambda metrics: gauge_samples(select_gauges(metrics, *gauges), labels),
        keys=labels,
        measures=lambda: pivot_metrics(*gauges, value="value"),
        finish=lambda df: (
            _rename_window_to_minute(df)
            .filter(thermal.is_throttled(hot_c, rated_mhz))
            .select(*labels, "minute", *gauges)
        ),
        time_column="minute",
    )


def utilization_percentiles(
    length: timedelta = HOUR, slide: timedelta = 5 * MINUTE
) -> WindowedView:
    """Compute exact utilization percentiles per cloud and region over a sliding window."""
    return WindowedView(
        samples=lambda metrics: gauge_samples(
            select_gauges(metrics, "util_pct"), REGION_KEYS
        ),
        keys=[*REGION_KEYS, "value"],
        measures=lambda: {"rows": row_count()},
        finish=lambda df: exact_percentiles(
            df,
            ["window_start", *REGION_KEYS],
            UTIL_PERCENTILES,
            F.sum("rows").alias("samples"),
            weight="rows",
        ),
        length=length,
        slide=slide,
    )


def underutilized_gpus(
    length: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
    threshold: float = IDLE_THRESHOLD_PCT,
) -> WindowedView:
    """Find GPUs whose p95 utilization is below `threshold` over a sliding window."""
    return WindowedView(
        samples=lambda metrics: utilization.with_utilization_level(
            gauge_samples(select_gauges(metrics, "util_pct"), GPU_LOCATION_KEYS),
            threshold,
            "value",
        ),
        keys=[*GPU_LOCATION_KEYS, "level"],
        measures=lambda: utilization.level_aggregates("value"),
        finish=lambda df: utilization.filter_p95_below_threshold(
            df, ["window_start", *GPU_LOCATION_KEYS], threshold
        ),
        length=length,
        slide=slide,
    )


def xid_errors(length: timedelta = DAY, slide: timedelta = HOUR) -> WindowedView:
    """Report the highest XID code and affected GPU count per cloud, region and sliding window."""
    labels = [*REGION_KEYS, "gpu_uuid"]
    return WindowedView(
        samples=lambda metrics: gauge_samples(
            faults.filter_xid_errors(metrics), labels
        ),
        keys=labels,
        measures=lambda: {"xid": max_measure("value")},
        finish=lambda df: faults.count_affected_gpus(df, "window_start", *REGION_KEYS),
        length=length,
        slide=slide,
    )


def xid_alerts() -> WindowedView:
    """Emit one alert per GPU, XID code and day, with first-seen and last-seen timestamps."""
    return WindowedView(
        samples=lambda metrics: gauge_samples(
            faults.filter_xid_errors(metrics), ["host", "gpu_uuid"]
        ),
        keys=["host", "gpu_uuid", "value"],
        measures=lambda: {
            "first_seen": min_measure("time"),
            "last_seen": max_measure("time"),
        },
        finish=lambda df: df.selectExpr(
            "host",
            "gpu_uuid",
            "value AS xid",
            "date(window_start) AS date",
            "first_seen",
            "last_seen",
        ),
        length=DAY,
        slide=DAY,
        time_column="date",
    )


def hottest_gpus(
    length: timedelta = 5 * MINUTE, slide: timedelta = MINUTE, k: int = 10
) -> WindowedView:
    """Rank the top `k` GPUs by their latest temperature in each sliding window."""

    def rank_by_temperature(df: DataFrame) -> DataFrame:
        latest_df = _latest_in_window(df, "gpu_uuid").withColumnRenamed(
            "value", "temp_c"
        )
        ranked_df = top_per_group(
            latest_df, ["window_start"], thermal.hottest_first_order(), k
        )
        return ranked_df.select(
            "window_start", "position", "gpu_uuid", "host", "temp_c", "time"
        )

    return WindowedView(
        samples=lambda metrics: gauge_samples(
            select_gauges(metrics, "temp_c"), ["gpu_uuid", "host"]
        ),
        keys=["gpu_uuid"],
        measures=_latest_sample,
        finish=rank_by_temperature,
        length=length,
        slide=slide,
    )


def memory_pressure(
    length: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    threshold: float = MEMORY_PRESSURE_RATIO,
) -> WindowedView:
    """Find GPUs whose latest memory usage ratio in a sliding window exceeds `threshold`."""
    return WindowedView(
        samples=lambda metrics: gauge_samples(
            select_gauges(metrics, *memory.MEMORY_GAUGES), ["gpu_uuid", "host"]
        ),
        keys=["gpu_uuid", "name"],
        measures=_latest_sample,
        finish=lambda df: memory.filter_memory_pressure(
            _latest_in_window(df, "gpu_uuid", "name"),
            ["window_start", "host", "gpu_uuid"],
            threshold,
        ),
        length=length,
        slide=slide,
    )


VIEWS = {
    view.__name__: view
    for view in (
        ingest_rate,
        power_draw,
        thermal_throttling,
        utilization_percentiles,
        underutilized_gpus,
        xid_errors,
        xid_alerts,
        hottest_gpus,
        memory_pressure,
    )
}


def _latest_sample() -> Measures:
    return {"latest": max_measure(F.struct("time", "record_id", "value", "host"))}


def _latest_in_window(panes_df: DataFrame, *keys: str) -> DataFrame:
    keys = ("window_start", *keys)
    return merge_aggregates(panes_df, keys, _latest_sample()).select(*keys, "latest.*")


def _rename_window_to_minute(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("window_start", "minute")
