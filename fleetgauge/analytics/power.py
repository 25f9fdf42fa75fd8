"""Fleet power draw and energy consumption, including the energy used by idle GPUs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import HOUR, MINUTE, seconds_between
from fleetgauge.operators.measures import (
    aggregate_measures,
    max_measure,
    row_count,
    total,
)
from fleetgauge.operators.selection import filter_recent, drop_null_times
from fleetgauge.operators.sequences import consecutive_intervals
from fleetgauge.operators.series import (
    gauge_samples,
    gauge_value,
    select_gauges,
    aggregate_by_time_bucket,
)
from fleetgauge.vocabulary import GPU_UTIL, IDLE_THRESHOLD_PCT, POWER_USAGE


def power_draw(
    metrics: DataFrame, now: datetime | None = None, lookback: timedelta = 6 * HOUR
) -> DataFrame:
    """Sum all power samples per cloud and minute, in kilowatts, newest first.

    A GPU that is scraped six times a minute is counted six times; see `mean_power_draw`.
    """
    power_rows = select_gauges(filter_recent(metrics, lookback, now), "power_w")
    minute_totals = aggregate_by_time_bucket(
        power_rows, ["cloud"], {"watts": total(gauge_value("power_w"))}
    )
    kilowatts = minute_totals.selectExpr("cloud", "minute", "watts / 1000 AS kilowatts")
    return kilowatts.orderBy(F.desc("minute"), "cloud")


def mean_power_draw(
    metrics: DataFrame, now: datetime | None = None, lookback: timedelta = 6 * HOUR
) -> DataFrame:
    """Sum each GPU's mean power per cloud and minute, in kilowatts, independent of scrape rate."""
    watts = gauge_value("power_w")
    power_rows = select_gauges(filter_recent(metrics, lookback, now), "power_w").filter(
        watts.isNotNull()
    )
    gpu_keys = ["cloud", "host", "gpu_idx", "gpu_uuid"]
    gpu_minutes = aggregate_by_time_bucket(
        power_rows, gpu_keys, {"watts": total(watts), "samples": row_count()}
    )
    return gpu_minutes.groupBy("cloud", "minute").agg(
        F.expr("sum(watts / samples) / 1000 AS kilowatts")
    )


def host_energy(
    metrics: DataFrame,
    max_gap: timedelta = MINUTE,
    idle_threshold_pct: float = IDLE_THRESHOLD_PCT,
) -> DataFrame:
    """Compute total and idle GPU hours and kilowatt-hours per host and day.

    Power is integrated with the trapezoidal rule between readings at most `max_gap` apart. Each
    interval takes its host, date and idle status from the earlier reading.
    """
    gauge_rows = drop_null_times(select_gauges(metrics, "power_w", "util_pct"))
    samples = gauge_samples(gauge_rows, ["gpu_uuid", "host"]).dropna(
        subset=["gpu_uuid", "value"]
    )
    measures = {
        "power": max_measure(
            F.expr(f"if(name = '{POWER_USAGE}', struct(value AS watts, host), NULL)")
        ),
        "util_pct": max_measure(F.expr(f"if(name = '{GPU_UTIL}', value, NULL)")),
    }
    readings = aggregate_measures(samples, ["gpu_uuid", "time"], measures).filter(
        "power IS NOT NULL"
    )
    hours = seconds_between("previous.time", "time") / 3600
    intervals = consecutive_intervals(
        readings, ["gpu_uuid"], ["power", "util_pct"], max_gap
    ).select(
        "previous.power.host",
        F.to_date("previous.time").alias("date"),
        hours.alias("hours"),
        (F.expr("(previous.power.watts + power.watts) / 2") * hours / 1000).alias(
            "energy"
        ),
        (F.col("previous.util_pct") < idle_threshold_pct).alias("idle"),
    )
    return intervals.groupBy("host", "date").agg(
        F.expr("sum(hours) AS gpu_hours"),
        F.expr("sum(energy) AS kwh"),
        F.expr("sum(if(idle, hours, 0)) AS idle_gpu_hours"),
        F.expr("sum(if(idle, energy, 0)) AS idle_kwh"),
    )
