"""GPU memory pressure detection."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import MINUTE
from fleetgauge.operators.ranking import latest_per
from fleetgauge.operators.selection import filter_recent
from fleetgauge.operators.series import gauge_samples, select_gauges
from fleetgauge.vocabulary import GAUGES, MEMORY_PRESSURE_RATIO

MEMORY_GAUGES = ("used_mib", "free_mib")


def memory_usage_ratio() -> Column:
    """Return `used_mib / (used_mib + free_mib)`, or null if the total is zero."""
    return F.expr("try_divide(used_mib, used_mib + free_mib)")


def memory_pressure(
    metrics: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = 5 * MINUTE,
    threshold: float = MEMORY_PRESSURE_RATIO,
) -> DataFrame:
    """Return GPUs whose latest memory usage ratio exceeds `threshold`, highest usage first."""
    memory_rows = select_gauges(filter_recent(metrics, lookback, now), *MEMORY_GAUGES)
    samples = gauge_samples(memory_rows, ["host", "gpu_uuid"])
    latest_samples = latest_per(
        samples, ["gpu_uuid", "name"], ties=["record_id", "value", "host"]
    )
    return filter_memory_pressure(
        latest_samples, ["host", "gpu_uuid"], threshold
    ).orderBy(F.desc("pct_used"))


def filter_memory_pressure(
    latest_samples: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Pivot the latest used and free readings by `keys` and keep rows with usage above `threshold`.

    The filter uses the unrounded ratio, so the rounded `pct_used` may equal the threshold.
    """
    pivoted = latest_samples.groupBy(*keys).agg(
        *(
            F.expr(f"max(value) FILTER (WHERE name = '{GAUGES[c]}') AS {c}")
            for c in MEMORY_GAUGES
        )
    )
    pct_used = F.expr("round(try_divide(100 * used_mib, used_mib + free_mib), 1)")
    return pivoted.filter(memory_usage_ratio() > threshold).withColumn(
        "pct_used", pct_used
    )
