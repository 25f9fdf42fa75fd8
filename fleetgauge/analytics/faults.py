"""Hardware error (XID code) analytics: affected regions, event rates and preceding telemetry.

The XID gauge holds the code of a GPU's last fault, not a count. An *event* is a positive reading
that differs from the GPU's previous reading; a GPU's first reading only serves as a baseline.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import DAY, HOUR, MINUTE, time_bucket_index
from fleetgauge.operators.measures import aggregate_measures, row_count
from fleetgauge.operators.selection import filter_recent
from fleetgauge.operators.sequences import (
    SPAN_MEASURES,
    with_rolling_max,
    assign_session_ids,
    with_previous,
)
from fleetgauge.operators.series import (
    aggregate_by_labels,
    gauge_value,
    gpu_readings,
    labelled_readings,
    pivot_metrics,
    select_gauges,
)
from fleetgauge.session import materialize


def is_xid_event() -> Column:
    """Return a predicate that matches XID events. Requires the `xid` and `previous` columns."""
    return F.expr("xid > 0 AND xid != previous.xid")


def extract_xid_events(readings: DataFrame) -> DataFrame:
    """Filter XID readings to events, adding the preceding code as `previous_xid`."""
    events = with_previous(readings, ["gpu_uuid"], ["xid"], keep=is_xid_event())
    return events.withColumn("previous_xid", F.col("previous.xid")).drop("previous")


def filter_xid_errors(metrics: DataFrame) -> DataFrame:
    """Return the XID gauge rows that report an error code."""
    error_rows = select_gauges(metrics, "xid").filter("gauge.value > 0")
    return error_rows.filter(gauge_value("xid").isNotNull())


def xid_errors(
    metrics: DataFrame, now: datetime | None = None, lookback: timedelta = DAY
) -> DataFrame:
    """Return the max XID code and affected GPU count per cloud and region, most affected first.

    Regions without errors are omitted.
    """
    error_rows = filter_xid_errors(filter_recent(metrics, lookback, now))
    gpu_errors = aggregate_by_labels(
        error_rows, ["cloud", "region", "gpu_uuid"], [], pivot_metrics("xid")
    )
    region_errors = count_affected_gpus(gpu_errors, "cloud", "region")
    return region_errors.orderBy(F.desc("gpus_affected"), F.desc("max_xid_seen"))


def count_affected_gpus(gpu_errors: DataFrame, *keys: str) -> DataFrame:
    """Compute the maximum `xid` and the distinct `gpu_uuid` count per `keys`."""
    return gpu_errors.groupBy(*keys).agg(
        F.max("xid").alias("max_xid_seen"),
        F.count_distinct("gpu_uuid").alias("gpus_affected"),
    )


def xid_event_rate(
    metrics: DataFrame, now: datetime | None = None, lookback: timedelta = DAY
) -> DataFrame:
    """Compute the event count, hourly event rate and reporting GPU count per cloud and region.

    Regions without events are included.
    """
    readings = labelled_readings(
        filter_recent(metrics, lookback, now), "xid", ["cloud", "region"]
    )
    event_count = F.count_if(is_xid_event())
    return (
        with_previous(readings, ["gpu_uuid"], ["xid"])
        .groupBy("cloud", "region")
        .agg(
            event_count.alias("events"),
            (event_count / (lookback / HOUR)).alias("events_per_hour"),
            F.count_distinct("gpu_uuid").alias("gpus"),
        )
    )


def xid_event_context(
    metrics: DataFrame, lookback: timedelta = 5 * MINUTE
) -> DataFrame:
    """Enrich each XID event with its GPU's telemetry from the preceding `lookback` window.

    Adds the latest utilization, temperature and power readings, and the peak temperature.
    """
    gauges = ["util_pct", "temp_c", "power_w"]
    events = materialize(extract_xid_events(gpu_readings(metrics, "xid")))

    # Events are rare, so limit the sort to readings in an event's time bucket or the previous one.
    time_bucket = time_bucket_index("time", lookback)
    event_buckets = events.select(
        "gpu_uuid", F.explode(F.array(time_bucket, time_bucket - 1)).alias("slot")
    )
    readings = gpu_readings(metrics, *gauges).withColumn("slot", time_bucket)
    context_readings = readings.join(
        event_buckets.distinct(), ["gpu_uuid", "slot"], "left_semi"
    )

    latest_value_exprs = {
        f"last_{g}": F.expr(f"if({g} IS NULL, NULL, struct(time, {g}))") for g in gauges
    }
    timeline = events.unionByName(context_readings, allowMissingColumns=True)
    rolling_exprs = latest_value_exprs | {"max_temp_c": F.col("temp_c")}
    enriched = with_rolling_max(timeline, ["gpu_uuid"], -lookback, rolling_exprs)
    return enriched.filter("xid IS NOT NULL").select(
        "gpu_uuid",
        "time",
        "xid",
        "previous_xid",
        *(f"last_{g}.{g}" for g in gauges),
        "max_temp_c",
    )


def xid_host_incidents(metrics: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Sessionize XID events per host and return the sessions that affect two or more GPUs.

    Consecutive events in a session are at most `max_gap` apart. Such incidents suggest a problem
    with the host's power, cooling or bus rather than with an individual GPU.
    """
    events = extract_xid_events(labelled_readings(metrics, "xid", ["host"])).filter(
        "host IS NOT NULL"
    )
    time_bucket = time_bucket_index("time", max_gap).alias("slot")
    bucketed_events = materialize(
        aggregate_measures(
            events,
            ["host", time_bucket, "gpu_uuid", "xid"],
            {**SPAN_MEASURES, "events": row_count()},
        )
    )
    spans = bucketed_events.groupBy("host", "slot").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")
    )
    sessions = assign_session_ids(spans, ["host"], max_gap).select(
        "host", "slot", "session"
    )
    incidents = (
        bucketed_events.join(sessions, ["host", "slot"])
        .groupBy("host", "session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("events").alias("events"),
            F.count_distinct("gpu_uuid").alias("gpus"),
            F.count_distinct("xid").alias("codes"),
        )
    )
    return incidents.filter("gpus >= 2").drop("session")
